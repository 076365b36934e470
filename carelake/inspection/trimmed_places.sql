-- Each landed customer's region and district with and without outer spaces.
SELECT
    id_cliente,
    region,
    departamento,
    trim(region, ' ') AS trimmed_region,
    trim(departamento, ' ') AS trimmed_district
FROM clientes_raw
