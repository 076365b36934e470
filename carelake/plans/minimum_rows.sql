-- The rows that a complete load of each serving table has at least.
SELECT table_name, minimum::BIGINT AS minimum, key_column
FROM (VALUES
    ('reclamos', 140000, 'id_reclamo'),
    ('clientes', 49000, 'id_cliente'),
    ('logs_app', 190000, 'id_log'),
    ('atenciones_callcenter', 29000, 'id_atencion')
) AS minimums (table_name, minimum, key_column)
