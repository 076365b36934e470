-- The key, customer and reason for dropping, if any, of every landed row.
-- uses: assessed_complaints, assessed_customers, assessed_app_logs, assessed_calls
SELECT 'reclamos' AS table_name, id_reclamo AS row_key, id_cliente, reason FROM assessed_complaints
UNION ALL SELECT 'clientes', id_cliente, id_cliente, reason FROM assessed_customers
UNION ALL SELECT 'logs_app', id_log, id_cliente, reason FROM assessed_app_logs
UNION ALL SELECT 'call_center', id_atencion, id_cliente, reason FROM assessed_calls
