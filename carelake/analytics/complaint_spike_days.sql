-- Days on which a region had at least five complaints, over three deviations above its recent mean.
-- uses: valid_and_open_complaints
WITH by_type AS (
    SELECT trim(region, ' ') AS region, fecha_apertura::DATE AS day, tipo_reclamo, count(*) AS n
    FROM valid_and_open_complaints
    WHERE region IS NOT NULL
    GROUP BY ALL
),
daily AS (
    SELECT
        region,
        day,
        sum(n)::BIGINT AS complaints,
        first(tipo_reclamo ORDER BY n DESC, tipo_reclamo) AS top_type
    FROM by_type
    GROUP BY region, day
)
SELECT
    this.region,
    this.day AS spike_day,
    this.complaints,
    avg(coalesce(earlier.complaints, 0)) AS baseline_mean,
    stddev_samp(coalesce(earlier.complaints, 0)) AS baseline_sd,
    this.top_type
FROM (SELECT *, unnest(range(1, 29))::INTEGER AS days_back FROM daily) AS this
LEFT JOIN daily AS earlier ON earlier.region = this.region AND earlier.day = this.day - days_back
WHERE this.day BETWEEN '2024-01-29' AND '2025-12-31' AND this.complaints >= 5
GROUP BY this.region, this.day, this.complaints, this.top_type
HAVING this.complaints > round(baseline_mean + 3 * baseline_sd, 9)
