-- Fault reports per clock hour and region of the customer.
-- uses: fault_reports, clean_customers
SELECT
    date_trunc('hour', reported_at) AS window_start,
    region,
    count(*) AS reports,
    count(DISTINCT id_cliente) AS customers,
    avg(signal_dbm) AS avg_signal
FROM fault_reports
LEFT JOIN clean_customers USING (id_cliente)
GROUP BY window_start, region
