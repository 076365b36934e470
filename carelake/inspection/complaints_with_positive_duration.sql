-- The landed complaints whose duration does not round to zero.
-- uses: complaint_durations
SELECT * FROM complaint_durations WHERE "hours" > 0
