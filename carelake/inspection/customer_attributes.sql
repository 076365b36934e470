-- The landed customers as complaints are enriched from them.
SELECT
    id_cliente,
    nombre AS nombre_cliente,
    tipo_plan AS tipo_plan_cliente,
    region AS region_cliente,
    fecha_alta AS fecha_alta_cliente
FROM clientes_raw
