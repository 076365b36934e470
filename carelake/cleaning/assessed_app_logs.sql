-- Every landed app event, with its time and the reason if cleaning drops it.
-- uses: readable_times
SELECT
    * EXCLUDE (text),
    CASE
        WHEN row_number() OVER (PARTITION BY id_log) > 1 THEN 'duplicates'
        WHEN id_cliente IS NULL THEN 'missing_required'
        WHEN moment IS NULL THEN 'bad_time'
    END AS reason
FROM logs_app_raw
LEFT JOIN readable_times ON text = "timestamp"
