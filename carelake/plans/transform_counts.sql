-- Per source, the way from the landed rows to the rows of the clean table.
-- uses: cleaning_funnel, clean_complaints
WITH written AS (
    SELECT *, if(table_name = 'reclamos', (SELECT count(*) FROM clean_complaints), rows_kept) AS n
    FROM cleaning_funnel
)
SELECT * EXCLUDE (rows_kept, n), n - rows_kept AS join_added, n AS rows_out FROM written
