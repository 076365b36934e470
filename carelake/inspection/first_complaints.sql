-- The valid complaint with the least id.
-- uses: valid_complaints
SELECT id_reclamo, tipo_reclamo, duracion_horas FROM valid_complaints ORDER BY id_reclamo LIMIT 1
