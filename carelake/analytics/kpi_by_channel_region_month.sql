-- Monthly service KPIs per channel and region.
-- uses: valid_complaints
WITH monthly AS (
    SELECT
        canal_ingreso,
        trim(region, ' ') AS region,
        date_trunc('month', fecha_apertura)::DATE AS month_start,
        count(*) AS complaints,
        avg(duracion_horas) AS ttr_hours,
        100 * count(*) FILTER (resuelto_primer_contacto) / count(*) AS fcr_pct,
        avg(csat_score) AS csat_avg
    FROM valid_complaints
    GROUP BY ALL
)
SELECT
    this.*,
    100 * this.complaints / sum(this.complaints) OVER (PARTITION BY this.region, this.month_start)
        AS share_pct,
    coalesce(earlier.complaints, 0) AS previous_complaints
FROM monthly AS this
LEFT JOIN monthly AS earlier
    ON earlier.canal_ingreso = this.canal_ingreso
    AND earlier.region IS NOT DISTINCT FROM this.region
    AND earlier.month_start = this.month_start - INTERVAL 1 MONTH
