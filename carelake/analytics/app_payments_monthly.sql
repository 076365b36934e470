-- Bill payments made in the app, per month and plan.
-- uses: app_logs_with_payload_fields, clean_customers
SELECT
    date_trunc('month', "timestamp")::DATE AS month_start,
    tipo_plan,
    count(*) AS payments,
    count(DISTINCT id_cliente) AS payers,
    count(*) - count(paid_pen) AS unreadable,
    count(*) FILTER (paid_pen < 0) AS refunds,
    coalesce(sum(paid_pen), 0) AS total_pen
FROM app_logs_with_payload_fields
LEFT JOIN clean_customers USING (id_cliente)
WHERE evento = 'pago_factura'
GROUP BY month_start, tipo_plan
