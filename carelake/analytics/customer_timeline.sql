-- Each customer's support contacts in time order.
-- uses: clean_app_logs, clean_calls, valid_and_open_complaints
WITH contacts (id_cliente, contact_at, gravity, kind, record_id) AS (
    SELECT id_cliente, "timestamp", 1, 'fault', id_log FROM clean_app_logs
    WHERE evento = 'reporte_falla'
    UNION ALL
    SELECT id_cliente, "timestamp", 2, 'chat', id_log FROM clean_app_logs
    WHERE evento = 'chat_soporte'
    UNION ALL
    SELECT id_cliente, fecha_llamada, 3, 'call', id_atencion FROM clean_calls
    WHERE id_cliente IS NOT NULL AND fecha_llamada IS NOT NULL
    UNION ALL
    SELECT id_cliente, fecha_apertura, 4, 'complaint', id_reclamo FROM valid_and_open_complaints
)
SELECT
    id_cliente,
    row_number() OVER in_order AS contact_no,
    contact_at,
    kind,
    record_id,
    date_diff('second', lag(contact_at) OVER in_order, contact_at) AS gap_seconds
FROM contacts
WINDOW in_order AS (PARTITION BY id_cliente ORDER BY contact_at, gravity, record_id)
