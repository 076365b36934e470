-- Every landed call, with its time and the reason if cleaning drops it.
-- uses: readable_times
SELECT
    * EXCLUDE (text),
    CASE
        WHEN row_number() OVER (PARTITION BY id_atencion) > 1 THEN 'duplicates'
        WHEN (tiempo_espera_seg >= 0 AND tiempo_atencion_seg > 0) IS NOT TRUE THEN 'bad_duration'
    END AS reason
FROM call_center_raw
LEFT JOIN readable_times ON text = fecha_llamada
