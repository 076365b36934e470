-- Each normalised spelling of the complaint type, and what the catalog makes of it.
-- uses: deduplicated_complaints, type_catalog
WITH typed AS (
    SELECT tipo_reclamo AS raw_form, lower(trim(tipo_reclamo, ' ')) AS spelling
    FROM deduplicated_complaints
)
SELECT
    spelling,
    complaint_type IS NOT NULL AS matched,
    coalesce(complaint_type, 'otro') AS tipo_reclamo,
    count(*) AS complaints,
    count(DISTINCT raw_form) AS raw_forms
FROM typed
LEFT JOIN type_catalog USING (spelling)
GROUP BY spelling, complaint_type
