-- Per day of the change feed and row-level rule, the changes that break it.
-- uses: timed_changes
WITH outcomes AS (
    SELECT fecha_cambio::DATE AS change_day, unnest([
        {rule: 'not_null', severity: 'FAIL', broken:
            id_cliente IS NULL OR opened IS NULL OR tipo_reclamo IS NULL OR canal_ingreso IS NULL},
        {rule: 'not_before', severity: 'WARN', broken: opened < '2020-01-01'},
        {rule: 'not_future', severity: 'FAIL', broken: opened > fecha_cambio},
        {rule: 'date_order', severity: 'FAIL', broken: closed < opened},
        {rule: 'csat_range', severity: 'WARN', broken: csat_score NOT BETWEEN 1 AND 5}
    ], recursive := true)
    FROM timed_changes
    WHERE NOT borrado
)
SELECT
    change_day,
    rule,
    count(*) AS checked,
    count(*) FILTER (broken) AS violations,
    if(violations = 0, 'PASS', severity) AS status
FROM outcomes
GROUP BY change_day, rule, severity
