-- Daily service KPIs per channel after the whole change feed.
-- uses: valid_complaints, current_complaints
WITH afterwards AS (
    SELECT
        fecha_apertura::DATE AS opened_day,
        canal_ingreso,
        count(*) AS complaints,
        avg(duracion_horas) AS ttr_hours,
        100 * count(*) FILTER (resuelto_primer_contacto) / count(*) AS fcr_pct,
        avg(csat_score) AS csat_avg
    FROM current_complaints
    GROUP BY ALL
)
SELECT
    *,
    (
        SELECT count(*) FROM valid_complaints
        WHERE fecha_apertura::DATE = opened_day AND canal_ingreso = afterwards.canal_ingreso
    ) AS complaints_before
FROM afterwards
