-- The valid complaints after the whole change feed.
-- uses: valid_complaints, changed_complaints
SELECT * FROM changed_complaints WHERE fecha_cierre IS NOT NULL
UNION ALL
SELECT *, NULL FROM valid_complaints ANTI JOIN reclamos_cambios USING (id_reclamo)
