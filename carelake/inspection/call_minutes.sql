-- Each landed call's waiting and talking seconds, and their total in minutes.
SELECT
    id_atencion,
    tiempo_espera_seg,
    tiempo_atencion_seg,
    round((tiempo_espera_seg + tiempo_atencion_seg) / 60, 2) AS "minutes"
FROM call_center_raw
