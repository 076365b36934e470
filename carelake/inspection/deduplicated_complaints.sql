-- The one raw row that is kept of each complaint.
-- uses: assessed_complaints
SELECT * EXCLUDE (opened, closed, reason)
FROM assessed_complaints
WHERE reason IS DISTINCT FROM 'duplicates'
