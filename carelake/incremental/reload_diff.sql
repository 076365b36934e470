-- The complaints that differ before and after the change feed.
-- uses: valid_complaints, current_complaints
WITH pairs AS (
    SELECT id_reclamo, earlier, later, hours_before, hours_after
    FROM (
        SELECT id_reclamo, to_json(r) AS earlier, duracion_horas AS hours_before
        FROM valid_complaints AS r
    )
    FULL JOIN (
        SELECT id_reclamo, to_json(r) AS later, duracion_horas AS hours_after
        FROM current_complaints AS r
    ) USING (id_reclamo)
)
SELECT
    id_reclamo,
    CASE WHEN earlier IS NULL THEN 'added' WHEN later IS NULL THEN 'removed' ELSE 'changed' END
        AS change,
    if(change = 'changed', array_to_string([
        name FOR name IN json_keys(earlier)
        IF json_extract_string(earlier, name) IS DISTINCT FROM json_extract_string(later, name)
    ], ','), NULL) AS changed_columns,
    hours_before,
    hours_after
FROM pairs
WHERE change <> 'changed' OR changed_columns <> ''
