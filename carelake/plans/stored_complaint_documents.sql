-- The clean complaints that have an id, each with its number of null values.
-- uses: clean_complaints
SELECT *, (18 - list_count(json_extract_string(to_json(complaint), '$.*')))::INTEGER AS null_members
FROM clean_complaints AS complaint
WHERE id_reclamo IS NOT NULL
