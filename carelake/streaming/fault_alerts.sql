-- A customer's third fault within 24 hours, unless their last alert is at most 24 hours old.
-- uses: fault_reports
WITH RECURSIVE candidates AS (
    SELECT this.id_log, this.id_cliente, this.reported_at AS alert_at, count(*) AS recent_faults
    FROM fault_reports AS this
    JOIN fault_reports AS earlier
        ON earlier.id_cliente = this.id_cliente
        AND earlier.reported_at >= this.reported_at - INTERVAL 24 HOUR
        AND (earlier.reported_at, earlier.id_log) <= (this.reported_at, this.id_log)
    GROUP BY ALL
    HAVING count(*) >= 3
),
alerts AS (
    SELECT * FROM candidates
    QUALIFY row_number() OVER (PARTITION BY id_cliente ORDER BY alert_at, id_log) = 1
    UNION ALL
    SELECT later.*
    FROM alerts
    JOIN candidates AS later
        ON later.id_cliente = alerts.id_cliente
        AND later.alert_at > alerts.alert_at + INTERVAL 24 HOUR
    QUALIFY row_number() OVER (PARTITION BY later.id_cliente ORDER BY later.alert_at, later.id_log) = 1
)
SELECT * FROM alerts
