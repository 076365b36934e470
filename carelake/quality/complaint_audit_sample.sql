-- The 100 published complaints that come first by a seeded digest of their id.
-- uses: clean_complaints, clean_customers
SELECT
    row_number() OVER (ORDER BY md5('42:' || id_reclamo) NULLS LAST)::INTEGER AS sample_position,
    id_reclamo,
    id_cliente,
    tipo_reclamo,
    duracion_horas,
    id_cliente <> '' AND id_cliente NOT IN (SELECT id_cliente FROM clean_customers) AS orphan
FROM clean_complaints
QUALIFY sample_position <= 100
