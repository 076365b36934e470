-- Fault reports per district of the customer and kind of fault.
-- uses: fault_reports, clean_customers
SELECT
    region,
    departamento,
    fault_type,
    count(*) AS reports,
    count(DISTINCT id_cliente) AS customers,
    count(signal_dbm) AS measured,
    avg(signal_dbm) AS avg_signal,
    min(signal_dbm) AS min_signal,
    count(*) FILTER (signal_dbm <= -110) AS weak_reports
FROM fault_reports
LEFT JOIN clean_customers USING (id_cliente)
GROUP BY region, departamento, fault_type
