-- Complaints, calls and app events per month and the region and plan that held at their time.
-- uses: valid_complaints, clean_calls, clean_app_logs, customer_plan_history
WITH facts AS (
    SELECT 'complaint' AS kind, id_cliente, fecha_apertura AS moment,
        duracion_horas, resuelto_primer_contacto, csat_score
    FROM valid_complaints
    UNION ALL BY NAME
    SELECT 'call' AS kind, id_cliente, fecha_llamada AS moment, tiempo_espera_seg FROM clean_calls
    UNION ALL BY NAME
    SELECT 'event' AS kind, id_cliente, "timestamp" AS moment FROM clean_app_logs
)
SELECT
    date_trunc('month', moment)::DATE AS month_start,
    held.region,
    held.tipo_plan,
    count(*) FILTER (kind = 'complaint') AS complaints,
    avg(duracion_horas) AS ttr_hours,
    100.0 * count(*) FILTER (resuelto_primer_contacto) / nullif(complaints, 0) AS fcr_pct,
    avg(csat_score) AS csat_avg,
    count(*) FILTER (kind = 'call') AS calls,
    avg(tiempo_espera_seg) AS avg_wait_sec,
    count(*) FILTER (kind = 'event') AS app_events,
    count(DISTINCT held.id_cliente) AS customers
FROM facts
LEFT JOIN customer_plan_history AS held
    ON held.id_cliente = facts.id_cliente
    AND coalesce(held.valid_from, '-infinity') <= moment
    AND coalesce(held.valid_to, 'infinity') > moment
GROUP BY 1, 2, 3
