-- Every landed complaint with NaN as null, its times, and the reason if cleaning drops it.
-- uses: readable_times
WITH landed AS (
    SELECT * REPLACE (
        if(isnan(duracion_horas), NULL, duracion_horas) AS duracion_horas,
        if(isnan(csat_score), NULL, csat_score) AS csat_score
    )
    FROM reclamos_raw
)
SELECT
    landed.*,
    opening.moment AS opened,
    closing.moment AS closed,
    CASE
        WHEN row_number() OVER (PARTITION BY id_reclamo ORDER BY landed) > 1 THEN 'duplicates'
        WHEN id_cliente IS NULL OR fecha_apertura IS NULL THEN 'missing_required'
        WHEN opened IS NULL OR closed IS NULL THEN 'bad_time'
        WHEN closed < opened + INTERVAL 18 SECOND THEN 'bad_duration'
    END AS reason
FROM landed
LEFT JOIN readable_times AS opening ON opening.text = fecha_apertura
LEFT JOIN readable_times AS closing ON closing.text = fecha_cierre
