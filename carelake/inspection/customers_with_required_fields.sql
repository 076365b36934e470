-- The landed customers that have an id and a name.
SELECT * FROM clientes_raw WHERE id_cliente IS NOT NULL AND nombre IS NOT NULL
