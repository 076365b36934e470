-- Per complaint, the faults that its customer reported in the 72 hours before, and the last one.
-- uses: valid_complaints, fault_reports
SELECT
    id_reclamo,
    count(id_log) OVER (PARTITION BY id_reclamo) AS faults,
    id_log,
    date_diff('second', reported_at, fecha_apertura) AS lead_seconds,
    fault_type,
    signal_dbm
FROM valid_complaints AS complaint
LEFT JOIN fault_reports AS report
    ON report.id_cliente = complaint.id_cliente
    AND reported_at BETWEEN fecha_apertura - INTERVAL 72 HOUR AND fecha_apertura
QUALIFY row_number() OVER (PARTITION BY id_reclamo ORDER BY reported_at DESC, id_log DESC) = 1
