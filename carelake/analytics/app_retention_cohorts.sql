-- Of the customers first seen in each month, those active in each later month.
-- uses: clean_app_logs
WITH events AS (
    SELECT
        id_cliente,
        date_trunc('month', min("timestamp") OVER (PARTITION BY id_cliente))::DATE AS cohort_month,
        "timestamp"
    FROM clean_app_logs
    WHERE "timestamp" BETWEEN '2020-01-01' AND '2026-01-01'
),
cohorts AS (SELECT cohort_month, count(DISTINCT id_cliente) AS cohort_size FROM events GROUP BY ALL)
SELECT
    cohort_month,
    date_diff('month', cohort_month, "timestamp")::INTEGER AS months_since,
    count(DISTINCT id_cliente) AS active,
    cohort_size,
    100 * active / cohort_size AS retention_pct
FROM events
JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
