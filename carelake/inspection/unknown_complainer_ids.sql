-- The customer ids of landed complaints that no landed customer has.
SELECT id_cliente FROM reclamos_raw WHERE id_cliente <> ''
EXCEPT
SELECT id_cliente FROM clientes_raw
