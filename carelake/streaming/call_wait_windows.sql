-- Waiting and abandonment in one-hour windows that begin every quarter of an hour.
-- uses: clean_calls
WITH windowed AS (
    SELECT
        *,
        time_bucket(INTERVAL 15 MINUTE, fecha_llamada) - to_minutes(unnest([0, 15, 30, 45]))
            AS window_start
    FROM clean_calls
    WHERE fecha_llamada IS NOT NULL
)
SELECT
    window_start,
    count(*) AS calls,
    avg(tiempo_espera_seg) AS avg_wait_sec,
    max(tiempo_espera_seg) AS max_wait_sec,
    count(*) FILTER (resultado = 'abandonado') AS abandoned
FROM windowed
GROUP BY window_start
