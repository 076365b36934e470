-- Calls whose customer reported a fault in the hour before.
-- uses: clean_calls, fault_reports
SELECT
    id_atencion,
    id_cliente,
    fecha_llamada,
    count(*) AS faults,
    last(id_log ORDER BY reported_at, id_log) AS last_fault_id,
    date_diff('second', max(reported_at), fecha_llamada) AS lead_seconds
FROM clean_calls
JOIN fault_reports USING (id_cliente)
WHERE reported_at BETWEEN fecha_llamada - INTERVAL 1 HOUR AND fecha_llamada
GROUP BY id_atencion, id_cliente, fecha_llamada
