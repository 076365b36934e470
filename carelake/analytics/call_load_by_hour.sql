-- Load and service level for each hour of the week.
-- uses: clean_calls
WITH week AS (
    SELECT (n // 24 + 1)::INTEGER AS week_day, (n % 24)::INTEGER AS hour_of_day
    FROM range(168) AS hours (n)
)
SELECT
    week_day,
    hour_of_day,
    count(id_atencion) AS calls,
    coalesce(sum(tiempo_atencion_seg), 0) / 3600 AS talk_hours,
    avg(tiempo_espera_seg) AS avg_wait_sec,
    100 * count(*) FILTER (resultado = 'abandonado') / nullif(calls, 0) AS abandoned_pct,
    100 * count(*) FILTER (tiempo_espera_seg <= 60 AND resultado IS DISTINCT FROM 'abandonado')
        / nullif(calls, 0) AS service_level_pct
FROM week
LEFT JOIN clean_calls ON isodow(fecha_llamada) = week_day AND hour(fecha_llamada) = hour_of_day
GROUP BY week_day, hour_of_day
