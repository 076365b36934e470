-- Each call with possible durations, once.
-- uses: assessed_calls
SELECT
    * EXCLUDE (moment, reason) REPLACE (
        moment AS fecha_llamada, lower(trim(resultado, ' ')) AS resultado
    ),
    round((tiempo_espera_seg + tiempo_atencion_seg) / 60, 2) AS tiempo_total_min
FROM assessed_calls
WHERE reason IS NULL
