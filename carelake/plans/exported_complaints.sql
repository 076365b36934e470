-- The clean complaints as they come back from CSV, where empty text is null.
-- uses: clean_complaints
SELECT * REPLACE (
    nullif(id_cliente, '') AS id_cliente,
    nullif(id_reclamo, '') AS id_reclamo,
    nullif(region, '') AS region,
    nullif(departamento, '') AS departamento,
    nullif(estado, '') AS estado,
    nullif(nombre_cliente, '') AS nombre_cliente,
    nullif(tipo_plan_cliente, '') AS tipo_plan_cliente,
    nullif(region_cliente, '') AS region_cliente,
    nullif(fecha_alta_cliente, '') AS fecha_alta_cliente
)
FROM clean_complaints
