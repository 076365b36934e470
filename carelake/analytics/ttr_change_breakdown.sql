-- The monthly change of the mean time to resolution, split by type into speed and mix.
-- uses: valid_complaints
WITH opened AS (
    SELECT *, date_trunc('month', fecha_apertura)::DATE AS opened_in FROM valid_complaints
),
months AS (
    SELECT opened_in, count(*) AS complaints, avg(duracion_horas) AS overall
    FROM opened
    GROUP BY opened_in
),
compared AS (
    SELECT
        this.opened_in AS month_start,
        tipo_reclamo,
        this.overall AS overall,
        prior.overall AS overall_before,
        count(*) FILTER (opened.opened_in = this.opened_in) / min(this.complaints) AS share_now,
        count(*) FILTER (opened.opened_in < this.opened_in) / min(prior.complaints) AS share_before,
        avg(duracion_horas) FILTER (opened.opened_in = this.opened_in) AS mean_now,
        avg(duracion_horas) FILTER (opened.opened_in < this.opened_in) AS mean_before
    FROM months AS this
    JOIN months AS prior ON prior.opened_in + INTERVAL 1 MONTH = this.opened_in
    JOIN opened ON opened.opened_in BETWEEN prior.opened_in AND this.opened_in
    GROUP BY ALL
)
SELECT
    month_start,
    tipo_reclamo,
    coalesce(mean_now - mean_before, 0) * (share_now + share_before) / 2 AS speed_hours,
    (share_now - share_before) * (
        coalesce((mean_now + mean_before) / 2, mean_now, mean_before)
        - (overall + overall_before) / 2
    ) AS mix_hours,
    overall - overall_before AS change_hours
FROM compared
