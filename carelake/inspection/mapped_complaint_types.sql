-- Each landed complaint's type as typed and as the catalog has it.
-- uses: type_catalog
SELECT id_reclamo, tipo_reclamo, coalesce(complaint_type, 'otro') AS mapped
FROM reclamos_raw
LEFT JOIN type_catalog ON spelling = lower(trim(tipo_reclamo, ' '))
