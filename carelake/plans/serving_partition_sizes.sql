-- The rows of each serving table per partition.
-- uses: clean_complaints, clean_customers, clean_app_logs, clean_calls
WITH labelled (table_name, partition_name) AS (
    SELECT 'reclamos', concat_ws(
        '.',
        if(canal_ingreso IN (
            'call_center', 'app_movil', 'portal_web', 'redes_sociales', 'tienda_fisica',
            'desconocido'
        ), canal_ingreso, 'other'),
        replace(tipo_reclamo, 'ó', '_'),
        if(estado IN ('cerrado', 'resuelto', 'en_proceso', 'escalado'), estado, 'other')
    )
    FROM clean_complaints
    UNION ALL
    SELECT 'clientes', coalesce(md5(region)[1], 'other') FROM clean_customers
    UNION ALL
    SELECT 'logs_app', CASE
        WHEN year("timestamp") < 2020 THEN '0001-01-01'
        WHEN year("timestamp") >= 2100 THEN '2100-01-01'
        ELSE strftime("timestamp", '%Y-%m-01')
    END
    FROM clean_app_logs
    UNION ALL
    SELECT 'atenciones_callcenter',
        if(resultado IN ('resuelto', 'escalado', 'abandonado', 'callback'), resultado, 'other')
    FROM clean_calls
)
SELECT table_name, partition_name, count(*) AS row_count FROM labelled GROUP BY ALL
