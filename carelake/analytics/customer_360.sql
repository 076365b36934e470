-- One profile per customer with their complaints, calls and app use.
-- uses: clean_customers, valid_complaints, clean_calls, clean_app_logs
WITH complaining AS (
    SELECT
        id_cliente,
        count(*) AS complaints,
        avg(duracion_horas) AS ttr_hours,
        avg(if(resuelto_primer_contacto, 100, 0)) AS fcr_pct,
        avg(csat_score) AS csat_avg,
        last(tipo_reclamo ORDER BY fecha_apertura, id_reclamo) AS last_complaint_type
    FROM valid_complaints
    GROUP BY id_cliente
),
waiting AS (
    SELECT id_cliente, count(*) - count(fecha_cierre) AS open_complaints
    FROM valid_and_open_complaints
    GROUP BY id_cliente
),
calling AS (
    SELECT id_cliente, count(*) AS calls, avg(tiempo_espera_seg) AS avg_wait_sec
    FROM clean_calls
    GROUP BY id_cliente
),
app_use AS (
    SELECT
        id_cliente,
        count(*) AS app_events,
        count(*) FILTER (evento = 'reporte_falla') AS fault_reports,
        max("timestamp") AS last_app_event
    FROM clean_app_logs
    GROUP BY id_cliente
)
SELECT * REPLACE (
    coalesce(complaints, 0) AS complaints,
    coalesce(open_complaints, 0) AS open_complaints,
    coalesce(calls, 0) AS calls,
    coalesce(app_events, 0) AS app_events,
    coalesce(fault_reports, 0) AS fault_reports
)
FROM (SELECT id_cliente, region, tipo_plan FROM clean_customers)
LEFT JOIN complaining USING (id_cliente)
LEFT JOIN waiting USING (id_cliente)
LEFT JOIN calling USING (id_cliente)
LEFT JOIN app_use USING (id_cliente)
