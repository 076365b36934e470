-- The contact details of customers with a complaint that is still open.
-- uses: clean_customers, valid_and_open_complaints
SELECT id_cliente, nombre, telefono, email, region, tipo_plan
FROM clean_customers
WHERE id_cliente IN (
    SELECT id_cliente FROM valid_and_open_complaints
    WHERE fecha_cierre IS NULL AND fecha_apertura <= '2026-01-01'
)
