-- Each day's records per table against the median of that weekday in the four weeks before.
-- uses: valid_and_open_complaints, clean_app_logs, clean_calls, report_days
WITH happened (table_name, happened_at) AS (
    SELECT 'reclamos', fecha_apertura FROM valid_and_open_complaints
    UNION ALL SELECT 'logs_app', "timestamp" FROM clean_app_logs
    UNION ALL SELECT 'call_center', fecha_llamada FROM clean_calls WHERE fecha_llamada IS NOT NULL
),
daily AS (
    SELECT table_name, report_day, count(*) FILTER (happened_at::DATE = report_day) AS records
    FROM happened, report_days
    GROUP BY table_name, report_day
)
SELECT
    today.table_name,
    today.report_day,
    today.records,
    median(earlier.records) AS usual_records,
    CASE
        WHEN today.records >= 0.75 * usual_records THEN 'PASS'
        WHEN usual_records - today.records <= 3 * sqrt(usual_records) THEN 'PASS'
        WHEN today.records < usual_records / 2 THEN 'FAIL'
        ELSE 'WARN'
    END AS status
FROM daily AS today
JOIN daily AS earlier
    ON today.table_name = earlier.table_name
    AND today.report_day - earlier.report_day IN (7, 14, 21, 28)
GROUP BY today.table_name, today.report_day, today.records
HAVING count(*) = 4
