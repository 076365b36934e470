-- The customer ids in use that no clean customer has, with the likely cause.
-- uses: valid_complaints, clean_app_logs, clean_calls, clean_customers
WITH used AS (
    SELECT id_cliente, 'complaint' AS source FROM valid_complaints
    UNION ALL SELECT id_cliente, 'app' FROM clean_app_logs
    UNION ALL SELECT id_cliente, 'call' FROM clean_calls
)
SELECT
    id_cliente,
    count(*) FILTER (source = 'complaint') AS complaints,
    count(*) FILTER (source = 'app') AS app_events,
    count(*) FILTER (source = 'call') AS calls,
    CASE
        WHEN id_cliente IN (SELECT id_cliente FROM clientes_raw) THEN 'dropped'
        WHEN upper(trim(id_cliente, ' ')) IN (SELECT id_cliente FROM clean_customers) THEN 'mistyped'
        ELSE 'unknown'
    END AS cause
FROM used
ANTI JOIN clean_customers USING (id_cliente)
WHERE id_cliente <> ''
GROUP BY id_cliente
