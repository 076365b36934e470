-- The normalised spellings of the six complaint types.
SELECT complaint_type, unnest(spellings) AS spelling
FROM (VALUES
    ('facturación', ['facturacion', 'facturación', 'cobro', 'cobro indebido', 'cargo']),
    ('cobertura', ['cobertura', 'señal', 'sin señal', 'sin cobertura']),
    ('velocidad', ['velocidad', 'internet lento', 'ancho de banda']),
    ('portabilidad', ['portabilidad', 'numero portado']),
    ('equipos', ['equipos', 'dispositivo', 'chip', 'sim']),
    ('otro', ['otro', 'otros', 'general'])
) AS catalog (complaint_type, spellings)
