-- The rate of fault reports per system and version, beside that of the regular version before.
-- uses: clean_app_logs
WITH releases AS (
    SELECT
        lower(trim(sistema_operativo, ' ')) AS os,
        version_app,
        count(*) AS events,
        count(DISTINCT id_cliente) AS customers,
        count(*) FILTER (evento = 'reporte_falla') AS faults,
        1000 * faults / events AS faults_per_1000,
        regexp_full_match(version_app, '\d{1,9}\.\d{1,9}\.\d{1,9}') IS TRUE AS is_regular
    FROM clean_app_logs
    GROUP BY os, version_app
)
SELECT
    * EXCLUDE (is_regular),
    lag(version_app) OVER in_order AS previous_version,
    lag(faults_per_1000) OVER in_order AS previous_per_1000
FROM releases
WHERE is_regular
WINDOW in_order AS (PARTITION BY os ORDER BY string_split(version_app, '.')::INTEGER[], version_app)
UNION ALL
SELECT * EXCLUDE (is_regular), NULL, NULL FROM releases WHERE NOT is_regular
