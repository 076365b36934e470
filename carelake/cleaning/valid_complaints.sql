-- Closed complaints with an id, a customer and sound times.
-- uses: valid_and_open_complaints
SELECT * FROM valid_and_open_complaints WHERE fecha_cierre IS NOT NULL
