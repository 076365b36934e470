-- Each landed app event's name as sent and in standard form.
SELECT id_log, evento, lower(trim(evento, ' ')) AS normalized FROM logs_app_raw
