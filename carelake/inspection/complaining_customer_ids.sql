-- The ids of landed customers that have a landed complaint.
SELECT DISTINCT id_cliente FROM clientes_raw SEMI JOIN reclamos_raw USING (id_cliente)
