-- The tally of all checks on the landed tables.
-- uses: raw_quality_gate
SELECT
    count(*) AS checks,
    count(*) FILTER (status = 'PASS') AS passed,
    count(*) FILTER (status = 'WARN') AS warned,
    count(*) FILTER (status = 'FAIL') AS failed,
    failed = 0 AS success
FROM raw_quality_gate
