-- The clean complaints, each once, with the attributes of their clean customer.
-- uses: standard_complaints, clean_customers
SELECT
    complaint.id_cliente,
    complaint.* EXCLUDE (id_cliente),
    customer.nombre AS nombre_cliente,
    customer.tipo_plan AS tipo_plan_cliente,
    customer.region AS region_cliente,
    customer.fecha_alta AS fecha_alta_cliente
FROM standard_complaints AS complaint
LEFT JOIN clean_customers AS customer ON customer.id_cliente = complaint.id_cliente
WHERE fecha_cierre IS NOT NULL
