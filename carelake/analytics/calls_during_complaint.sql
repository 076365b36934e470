-- Per complaint, the calls that its customer made while it was unresolved.
-- uses: valid_complaints, clean_calls
SELECT
    id_reclamo,
    count(id_atencion) AS calls,
    count(*) FILTER (resultado = 'abandonado') AS abandoned,
    coalesce(sum(tiempo_espera_seg + tiempo_atencion_seg), 0)::BIGINT AS call_seconds,
    min(fecha_llamada) AS first_call_at,
    max(fecha_llamada) AS last_call_at
FROM valid_complaints
LEFT JOIN clean_calls
    ON clean_calls.id_cliente = valid_complaints.id_cliente
    AND fecha_llamada BETWEEN fecha_apertura AND fecha_cierre
GROUP BY id_reclamo
