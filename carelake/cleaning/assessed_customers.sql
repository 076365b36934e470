-- Every landed customer, with the reason if cleaning drops it.
SELECT
    *,
    CASE
        WHEN row_number() OVER (PARTITION BY id_cliente ORDER BY clientes_raw) > 1 THEN 'duplicates'
        WHEN id_cliente IS NULL OR nombre IS NULL THEN 'missing_required'
    END AS reason
FROM clientes_raw
