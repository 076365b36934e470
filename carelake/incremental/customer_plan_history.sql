-- Each customer's versions of plan and region.
-- uses: clean_customers
WITH entries AS (
    SELECT id_cliente, NULL::TIMESTAMP AS valid_from, tipo_plan, region FROM clean_customers
    UNION ALL
    SELECT id_cliente, fecha_cambio, lower(trim(tipo_plan, ' ')), trim(region, ' ')
    FROM clientes_cambios
    SEMI JOIN clean_customers USING (id_cliente)
    QUALIFY row_number() OVER (PARTITION BY id_cliente, fecha_cambio ORDER BY id_cambio DESC) = 1
),
effective AS (
    SELECT * FROM entries
    WINDOW in_order AS (PARTITION BY id_cliente ORDER BY valid_from NULLS FIRST)
    QUALIFY valid_from IS NULL
        OR tipo_plan IS DISTINCT FROM lag(tipo_plan) OVER in_order
        OR region IS DISTINCT FROM lag(region) OVER in_order
)
SELECT
    id_cliente,
    (row_number() OVER in_order)::INTEGER AS version_no,
    tipo_plan,
    region,
    valid_from,
    lead(valid_from) OVER in_order AS valid_to,
    valid_to IS NULL AS is_current
FROM effective
WINDOW in_order AS (PARTITION BY id_cliente ORDER BY valid_from NULLS FIRST)
