-- Each channel's published complaints, and their percentage rounded half up to one decimal.
-- uses: clean_complaints
SELECT
    canal_ingreso,
    count(*) AS total,
    ((2000 * total + sum(total) OVER ()) // (2 * sum(total) OVER ())) / 10 AS share_pct
FROM clean_complaints
GROUP BY canal_ingreso
