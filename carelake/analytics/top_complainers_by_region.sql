-- The ten customers of each region with the most valid complaints.
-- uses: valid_complaints, clean_customers
SELECT
    id_cliente,
    customer.region,
    row_number() OVER (PARTITION BY customer.region ORDER BY count(*) DESC, id_cliente)::INTEGER
        AS region_rank,
    tipo_plan,
    count(*) AS complaints,
    avg(duracion_horas) AS ttr_hours,
    100 * count(*) FILTER (resuelto_primer_contacto) / count(*) AS fcr_pct,
    avg(csat_score) AS csat_avg
FROM clean_customers AS customer
JOIN valid_complaints USING (id_cliente)
GROUP BY id_cliente, customer.region, tipo_plan
QUALIFY region_rank <= 10
