-- App events by how far they lag behind the newest event that arrived up to them.
-- uses: clean_app_logs
WITH arrivals AS (
    SELECT date_diff('second', "timestamp", max("timestamp") OVER (ORDER BY id_log)) AS lateness
    FROM clean_app_logs
    WHERE "timestamp" BETWEEN '2020-01-01' AND '2026-01-01'
)
SELECT
    CASE
        WHEN lateness = 0 THEN 'on_time'
        WHEN lateness <= 60 THEN 'minute'
        WHEN lateness <= 3600 THEN 'hour'
        WHEN lateness <= 86400 THEN 'day'
        WHEN lateness <= 604800 THEN 'week'
        ELSE 'longer'
    END AS bucket,
    count(*) AS events,
    max(lateness) AS max_seconds,
    100 * sum(events) OVER (ORDER BY max_seconds) / sum(events) OVER () AS cumulative_pct
FROM arrivals
GROUP BY bucket
