-- The rows of each required source.
SELECT 'reclamos' AS table_name, count(*) AS row_count FROM reclamos_raw
UNION ALL SELECT 'clientes', count(*) FROM clientes_raw
UNION ALL SELECT 'logs_app', count(*) FROM logs_app_raw
UNION ALL SELECT 'call_center', count(*) FROM call_center_raw
