-- Per region and day, the complaints opened, closed and still unresolved at the day's end.
-- uses: valid_and_open_complaints, report_days
WITH spans AS (
    SELECT
        trim(region, ' ') AS region,
        fecha_apertura::DATE AS opening,
        coalesce(fecha_cierre::DATE, 'infinity') AS closing,
        count(*) AS n
    FROM valid_and_open_complaints
    GROUP BY ALL
),
seen_on AS (SELECT *, unnest((SELECT list(report_day) FROM report_days)) AS report_day FROM spans)
SELECT
    region,
    report_day,
    sum(if(opening = report_day, n, 0))::BIGINT AS opened,
    sum(if(closing = report_day, n, 0))::BIGINT AS closed,
    sum(if(opening <= report_day AND closing > report_day, n, 0))::BIGINT AS backlog,
    sum(if(opening < report_day - 30 AND closing > report_day, n, 0))::BIGINT AS aged_backlog
FROM seen_on
GROUP BY region, report_day
