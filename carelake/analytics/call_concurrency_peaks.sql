-- Each day's most lines held and callers queueing. A peak begins with a call or at midnight.
-- uses: clean_calls
WITH spans AS (
    SELECT
        fecha_llamada AS started,
        started + to_seconds(tiempo_espera_seg) AS answered,
        answered + to_seconds(tiempo_atencion_seg) AS ended
    FROM clean_calls
),
by_day AS (
    SELECT
        *,
        unnest(generate_series(started::DATE, (ended - INTERVAL 1 SECOND)::DATE, INTERVAL 1 DAY))
            AS midnight
    FROM spans
),
levels AS (
    SELECT midnight, moment, count(*) AS lines, count(*) FILTER (moment < answered) AS waiting
    FROM (SELECT DISTINCT midnight, greatest(started, midnight) AS moment FROM by_day)
    JOIN by_day USING (midnight)
    WHERE started <= moment AND moment < ended
    GROUP BY midnight, moment
)
SELECT
    midnight::DATE AS call_day,
    max(lines) AS peak_lines,
    first(moment ORDER BY lines DESC, moment) AS peak_at,
    max(waiting) AS peak_waiting
FROM levels
GROUP BY midnight
