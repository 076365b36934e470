-- Every value of the categorical columns after cleaning.
-- uses: valid_complaints, clean_customers, clean_app_logs, clean_calls
WITH cells (table_name, column_name, column_value, in_catalog) AS (
    SELECT 'reclamos', 'tipo_reclamo', tipo_reclamo,
        tipo_reclamo IN (SELECT complaint_type FROM type_catalog)
    FROM valid_complaints
    UNION ALL
    SELECT 'reclamos', 'canal_ingreso', canal_ingreso, canal_ingreso IN (
        'call_center', 'app_movil', 'portal_web', 'redes_sociales', 'tienda_fisica', 'desconocido'
    )
    FROM valid_complaints
    UNION ALL
    SELECT 'reclamos', 'estado', estado, estado IN ('cerrado', 'resuelto', 'en_proceso', 'escalado')
    FROM valid_complaints
    UNION ALL
    SELECT 'clientes', 'tipo_plan', tipo_plan,
        tipo_plan IN ('prepago', 'postpago_basico', 'postpago_premium', 'empresarial', 'hogar')
    FROM clean_customers
    UNION ALL
    SELECT 'logs_app', 'evento', evento, evento IN (
        'login', 'logout', 'consulta_saldo', 'recarga', 'reporte_falla', 'cambio_plan',
        'descarga_factura', 'chat_soporte', 'consulta_cobertura', 'pago_factura'
    )
    FROM clean_app_logs
    UNION ALL
    SELECT 'call_center', 'resultado', resultado,
        resultado IN ('resuelto', 'escalado', 'abandonado', 'callback')
    FROM clean_calls
)
SELECT
    table_name,
    column_name,
    column_value,
    count(*) AS row_count,
    100 * count(*) / sum(count(*)) OVER same_column AS share_pct,
    in_catalog,
    row_number() OVER (same_column ORDER BY column_value NULLS LAST) AS value_position
FROM cells
GROUP BY table_name, column_name, column_value, in_catalog
WINDOW same_column AS (PARTITION BY table_name, column_name)
