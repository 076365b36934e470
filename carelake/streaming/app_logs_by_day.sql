-- The clean app events with their calendar day.
-- uses: clean_app_logs
SELECT *, "timestamp"::DATE AS event_day FROM clean_app_logs
