-- Per month, the days with a fault report that went on to a chat, a call and a complaint.
-- uses: customer_timeline
WITH journeys AS (
    SELECT id_cliente, min(contact_at) AS started, started + INTERVAL 168 HOUR AS deadline
    FROM customer_timeline
    WHERE kind = 'fault'
    GROUP BY id_cliente, contact_at::DATE
)
SELECT
    date_trunc('month', started)::DATE AS month_start,
    count(*) AS journeys,
    count(*) FILTER (chatted.contact_at <= deadline) AS reached_chat,
    count(*) FILTER (called.contact_at <= deadline) AS reached_call,
    count(*) FILTER (complained.contact_at <= deadline) AS reached_complaint,
    avg(date_diff('second', started, complained.contact_at) / 3600)
        FILTER (complained.contact_at <= deadline) AS avg_hours_to_complaint
FROM journeys
ASOF LEFT JOIN (FROM customer_timeline WHERE kind = 'chat') AS chatted
    ON chatted.id_cliente = journeys.id_cliente AND started <= chatted.contact_at
ASOF LEFT JOIN (FROM customer_timeline WHERE kind = 'call') AS called
    ON called.id_cliente = chatted.id_cliente AND chatted.contact_at <= called.contact_at
ASOF LEFT JOIN (FROM customer_timeline WHERE kind = 'complaint') AS complained
    ON complained.id_cliente = called.id_cliente AND called.contact_at <= complained.contact_at
GROUP BY month_start
