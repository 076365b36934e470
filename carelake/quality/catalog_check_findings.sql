-- Every complaint type and channel as landed and as published, with its check's verdict.
-- uses: clean_complaints, type_catalog
WITH staged AS (
    SELECT 'landed' AS stage, tipo_reclamo, canal_ingreso FROM reclamos_raw
    UNION ALL
    SELECT 'published', tipo_reclamo, canal_ingreso FROM clean_complaints
),
counted AS (
    SELECT stage, column_name, column_value, count(*) AS row_count
    FROM (UNPIVOT staged ON tipo_reclamo, canal_ingreso INTO NAME column_name VALUE column_value)
    GROUP BY ALL
),
judged AS (
    SELECT *, if(
        column_name = 'tipo_reclamo',
        column_value NOT IN (SELECT complaint_type FROM type_catalog),
        column_value NOT IN (
            'call_center', 'app_movil', 'portal_web', 'redes_sociales', 'tienda_fisica',
            'desconocido'
        )
    ) AS offending
    FROM counted
)
SELECT
    *,
    count(*) FILTER (offending) OVER (PARTITION BY stage, column_name) AS offenders,
    if(offenders = 0, 'PASS', if(column_name = 'tipo_reclamo', 'FAIL', 'WARN')) AS status
FROM judged
