-- Each valid complaint with the version of its customer that held at its opening.
-- uses: valid_complaints, customer_plan_history
SELECT
    id_reclamo,
    complaint.id_cliente,
    fecha_apertura,
    held.version_no,
    held.tipo_plan AS plan_at_opening,
    held.region AS region_at_opening,
    latest.tipo_plan AS current_plan
FROM valid_complaints AS complaint
LEFT JOIN customer_plan_history AS held
    ON held.id_cliente = complaint.id_cliente
    AND coalesce(held.valid_from, '-infinity') <= fecha_apertura
    AND coalesce(held.valid_to, 'infinity') > fecha_apertura
LEFT JOIN customer_plan_history AS latest
    ON latest.id_cliente = complaint.id_cliente AND latest.is_current
