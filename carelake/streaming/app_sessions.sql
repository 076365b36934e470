-- Each customer's runs of app events that are at most half an hour apart.
-- uses: clean_app_logs
WITH marked AS (
    SELECT
        *,
        "timestamp" - lag("timestamp") OVER (PARTITION BY id_cliente ORDER BY "timestamp")
            > INTERVAL 1800 SECOND AS after_gap
    FROM clean_app_logs
),
numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY id_cliente ORDER BY "timestamp") AS visit
    FROM marked
)
SELECT
    id_cliente,
    min("timestamp") AS session_start,
    max("timestamp") AS session_end,
    count(*) AS events,
    count(*) FILTER (evento = 'reporte_falla') AS faults,
    count(*) FILTER (evento = 'chat_soporte') AS chats
FROM numbered
GROUP BY id_cliente, visit
