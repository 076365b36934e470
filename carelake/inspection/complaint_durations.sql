-- The hours that each chronological complaint took, rounded half up to two decimals.
-- uses: chronological_complaints
SELECT *, ((date_diff('second', opened, closed) + 18) // 36) / 100 AS "hours"
FROM chronological_complaints
