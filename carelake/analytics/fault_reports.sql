-- The faults reported in the app, with their kind and signal strength.
-- uses: app_logs_with_payload_fields
SELECT id_log, id_cliente, "timestamp" AS reported_at, fault_type, signal_dbm
FROM app_logs_with_payload_fields
WHERE evento = 'reporte_falla'
