-- Per channel and day, the service KPIs of the complaints opened in the trailing 28 days.
-- uses: valid_complaints, report_days
WITH grid AS (
    SELECT canal_ingreso, unnest((SELECT list(report_day) FROM report_days)) AS report_day
    FROM (SELECT DISTINCT canal_ingreso FROM valid_complaints)
),
counted_on AS (
    SELECT *, fecha_apertura::DATE + unnest(range(28))::INTEGER AS report_day FROM valid_complaints
)
SELECT
    canal_ingreso,
    report_day,
    count(*) FILTER (fecha_apertura::DATE = report_day) AS opened,
    count(id_reclamo) AS complaints,
    avg(duracion_horas) AS ttr_hours,
    100 * count(*) FILTER (resuelto_primer_contacto) / nullif(complaints, 0) AS fcr_pct,
    avg(csat_score) AS csat_avg
FROM grid
LEFT JOIN counted_on USING (canal_ingreso, report_day)
GROUP BY canal_ingreso, report_day
