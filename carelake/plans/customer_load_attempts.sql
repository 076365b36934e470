-- Offering the clean customers, and then the landed ones, to a table that must be unique by id.
-- uses: clean_customers
WITH repeated AS (SELECT id_cliente FROM clientes_raw GROUP BY id_cliente HAVING count(*) > 1)
SELECT
    1 AS attempt,
    count(*) AS offered_rows,
    0::BIGINT AS repeated_keys,
    true AS accepted,
    count(*) AS served_rows
FROM clean_customers
UNION ALL
SELECT
    2,
    count(*),
    (SELECT count(*) FROM repeated),
    NOT EXISTS (FROM repeated),
    if(EXISTS (FROM repeated), (SELECT count(*) FROM clean_customers), count(*))
FROM clientes_raw
