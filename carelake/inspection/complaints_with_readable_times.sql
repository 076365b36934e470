-- The landed complaints whose opening and closing can both be read.
-- uses: assessed_complaints
SELECT id_reclamo, opened, closed
FROM assessed_complaints
WHERE opened IS NOT NULL AND closed IS NOT NULL
