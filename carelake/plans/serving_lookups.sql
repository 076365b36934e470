-- One day's logs, one type's and one state's complaints and one region's customers, newest first.
-- uses: clean_app_logs, clean_complaints, clean_customers
WITH found (lookup_name, record_id, id_cliente, record_time, category) AS (
    SELECT 'logs_by_time', id_log, id_cliente, "timestamp", evento
    FROM clean_app_logs WHERE "timestamp"::DATE = '2025-12-29'
    UNION ALL
    SELECT 'complaints_by_type', id_reclamo, id_cliente, fecha_apertura, canal_ingreso
    FROM clean_complaints WHERE tipo_reclamo = 'portabilidad'
    UNION ALL
    SELECT 'complaints_by_state', id_reclamo, id_cliente, fecha_apertura, canal_ingreso
    FROM clean_complaints WHERE estado = 'en_proceso'
    UNION ALL
    SELECT 'customers_by_region', id_cliente, id_cliente, NULL, tipo_plan
    FROM clean_customers WHERE region = 'Orquenda'
)
SELECT
    lookup_name,
    row_number() OVER (
        PARTITION BY lookup_name ORDER BY record_time DESC, record_id NULLS LAST
    ) AS result_position,
    * EXCLUDE (lookup_name)
FROM found
