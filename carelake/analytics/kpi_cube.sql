-- Service KPIs for every combination of type, channel and plan.
-- uses: valid_complaints, clean_customers
SELECT
    grouping(tipo_reclamo, canal_ingreso, tipo_plan)::INTEGER AS rolled_up,
    tipo_reclamo,
    canal_ingreso,
    tipo_plan,
    count(*) AS complaints,
    avg(duracion_horas) AS ttr_hours,
    100 * count(*) FILTER (resuelto_primer_contacto) / count(*) AS fcr_pct,
    avg(csat_score) AS csat_avg,
    100 * count(*) FILTER (reabierto_7dias) / count(*) AS reopened_pct,
    count(DISTINCT id_cliente) AS customers
FROM valid_complaints
LEFT JOIN clean_customers USING (id_cliente)
GROUP BY CUBE (tipo_reclamo, canal_ingreso, tipo_plan)
HAVING count(*) > 0
