-- The key of every row of the four serving tables.
-- uses: clean_complaints, clean_customers, clean_app_logs, clean_calls
SELECT 'reclamos' AS table_name, id_reclamo AS row_key FROM clean_complaints
UNION ALL SELECT 'clientes', id_cliente FROM clean_customers
UNION ALL SELECT 'logs_app', id_log FROM clean_app_logs
UNION ALL SELECT 'atenciones_callcenter', id_atencion FROM clean_calls
