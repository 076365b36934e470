-- Each serving table's rows against its minimum, and a spot check of the complaints.
-- uses: minimum_rows, published_keys, overall_kpis, first_complaints
WITH counted AS (SELECT table_name, count(*) AS published FROM published_keys GROUP BY table_name)
SELECT
    table_name,
    coalesce(published, 0) AS row_count,
    minimum,
    if(row_count >= minimum, 'OK', 'LOW') AS status,
    ttr_hours,
    id_reclamo AS sample_id,
    tipo_reclamo AS sample_type,
    duracion_horas AS sample_hours
FROM minimum_rows
LEFT JOIN counted USING (table_name)
LEFT JOIN overall_kpis ON table_name = 'reclamos' AND complaints > 0
LEFT JOIN first_complaints ON table_name = 'reclamos'
