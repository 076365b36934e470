-- The clean complaints, once per landed row of their customer.
-- uses: standard_complaints
SELECT
    complaint.id_cliente,
    complaint.* EXCLUDE (id_cliente),
    customer.nombre AS nombre_cliente,
    customer.tipo_plan AS tipo_plan_cliente,
    customer.region AS region_cliente,
    customer.fecha_alta AS fecha_alta_cliente
FROM standard_complaints AS complaint
LEFT JOIN clientes_raw AS customer ON customer.id_cliente = complaint.id_cliente
WHERE fecha_cierre IS NOT NULL
