-- The 21 checks on the tables as landed.
-- uses: assessed_rows, minimum_rows, type_catalog, unlisted_channels, unknown_complainer_ids
WITH landed_keys AS (
    SELECT replace(table_name, 'call_center', 'atenciones_callcenter') AS table_name, count(*) AS n
    FROM assessed_rows
    GROUP BY table_name, row_key
),
sizes AS (
    SELECT minimum_rows.*, coalesce(sum(n), 0) AS landed, count(*) FILTER (n > 1) AS repeated
    FROM minimum_rows
    LEFT JOIN landed_keys USING (table_name)
    GROUP BY ALL
),
complaint_rules AS (
    SELECT unnest([
        ('not_null', 'id_reclamo', 'FAIL', count(*) - count(id_reclamo)),
        ('not_null', 'id_cliente', 'FAIL', count(*) - count(id_cliente)),
        ('not_null', 'fecha_apertura', 'FAIL', count(*) - count(opened)),
        ('not_null', 'tipo_reclamo', 'FAIL', count(*) - count(tipo_reclamo)),
        ('not_null', 'canal_ingreso', 'FAIL', count(*) - count(canal_ingreso)),
        ('not_before', 'fecha_apertura', 'WARN', count(*) FILTER (opened < '2020-01-01')),
        ('not_future', 'fecha_apertura', 'FAIL', count(*) FILTER (opened > '2026-01-01')),
        ('date_order', 'fecha_cierre', 'FAIL', count(opened) - count(*) FILTER (closed >= opened)),
        ('range', 'duracion_horas', 'WARN',
            count(*) - count(*) FILTER (duracion_horas > 0 AND duracion_horas <= 8760)),
        ('range', 'csat_score', 'WARN', count(*) - count(*) FILTER (csat_score BETWEEN 1 AND 5)),
        ('catalog', 'tipo_reclamo', 'FAIL', count(DISTINCT tipo_reclamo)
            FILTER (tipo_reclamo NOT IN (SELECT complaint_type FROM type_catalog))),
        ('catalog', 'canal_ingreso', 'WARN', (SELECT count(*) FROM unlisted_channels))
    ]::STRUCT(rule VARCHAR, column_name VARCHAR, severity VARCHAR, n BIGINT)[], recursive := true)
    FROM assessed_complaints
    UNION ALL
    SELECT 'referential', 'id_cliente', if(count(*) <= 5, 'WARN', 'FAIL'), count(*)
    FROM unknown_complainer_ids
),
report (table_name, rule, column_name, observed, status) AS (
    SELECT 'reclamos', rule, column_name, n, if(n = 0, 'PASS', severity) FROM complaint_rules
    UNION ALL
    SELECT table_name, 'unique_key', key_column, repeated, if(repeated = 0, 'PASS', 'FAIL')
    FROM sizes
    UNION ALL
    SELECT table_name, 'min_rows', '*', landed::BIGINT,
        CASE WHEN landed >= minimum THEN 'PASS' WHEN landed > minimum * 0.9 THEN 'WARN' ELSE 'FAIL' END
    FROM sizes
)
SELECT *, bool_and(status <> 'FAIL') OVER () AS success FROM report
