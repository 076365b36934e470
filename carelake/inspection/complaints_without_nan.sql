-- The landed complaints with NaN as null.
-- uses: assessed_complaints
SELECT * EXCLUDE (opened, closed, reason) FROM assessed_complaints
