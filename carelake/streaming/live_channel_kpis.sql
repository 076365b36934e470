-- Per channel, the open complaints and the KPIs of the valid ones in the change feed.
-- uses: changed_complaints
SELECT
    canal_ingreso,
    count(*) - count(fecha_cierre) AS open_complaints,
    count(fecha_cierre) AS complaints,
    avg(duracion_horas) AS ttr_hours,
    avg(if(resuelto_primer_contacto, 100, 0)) FILTER (fecha_cierre IS NOT NULL) AS fcr_pct,
    avg(csat_score) FILTER (fecha_cierre IS NOT NULL) AS csat_avg
FROM changed_complaints
GROUP BY canal_ingreso
