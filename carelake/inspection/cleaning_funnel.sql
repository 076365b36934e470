-- Per source, the landed rows by what cleaning does with them.
-- uses: assessed_rows
WITH marked AS (SELECT table_name, coalesce(reason, 'kept') AS fate FROM assessed_rows)
SELECT
    table_name,
    count(fate) AS rows_in,
    count(*) FILTER (fate = 'duplicates') AS duplicates,
    count(*) FILTER (fate = 'missing_required') AS missing_required,
    count(*) FILTER (fate = 'bad_time') AS bad_time,
    count(*) FILTER (fate = 'bad_duration') AS bad_duration,
    count(*) FILTER (fate = 'kept') AS rows_kept
FROM unnest(['reclamos', 'clientes', 'logs_app', 'call_center']) AS sources (table_name)
LEFT JOIN marked USING (table_name)
GROUP BY table_name
