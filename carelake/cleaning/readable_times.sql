-- Every time text of the landed tables that can be read, with the time that it names.
WITH written AS (
    SELECT unnest([fecha_apertura, fecha_cierre]) AS text FROM reclamos_raw
    UNION SELECT "timestamp" FROM logs_app_raw
    UNION SELECT fecha_llamada FROM call_center_raw
    UNION SELECT unnest([fecha_apertura, fecha_cierre]) FROM reclamos_cambios
)
SELECT
    text,
    try_strptime(
        regexp_extract(text, '^[\s\v]*(\d{4}-\d\d?-\d\d? \d\d?:\d\d?:\d\d?)', 1),
        '%Y-%m-%d %H:%M:%S'
    ) AS moment
FROM written
WHERE year(moment) >= 1
