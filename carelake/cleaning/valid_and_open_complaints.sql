-- Complaints with an id, a customer and sound times; the open ones have no closing.
-- uses: standard_complaints
SELECT * FROM standard_complaints WHERE id_reclamo IS NOT NULL
