-- Each app event with a customer and a readable time, once.
-- uses: assessed_app_logs
SELECT * EXCLUDE (moment, reason) REPLACE (moment AS "timestamp", lower(trim(evento, ' ')) AS evento)
FROM assessed_app_logs
WHERE reason IS NULL
