-- Percentiles of the time to resolution by type and number of escalations.
-- uses: valid_complaints
SELECT
    tipo_reclamo,
    CASE
        WHEN num_reescalamientos IN (0, 1, 2) THEN num_reescalamientos::VARCHAR
        WHEN num_reescalamientos > 2 THEN '3+'
        ELSE 'unknown'
    END AS escalations,
    count(*) AS complaints,
    quantile_cont(duracion_horas, 0.5) AS p50_hours,
    quantile_cont(duracion_horas, 0.9) AS p90_hours,
    quantile_cont(duracion_horas, 0.99) AS p99_hours,
    avg(duracion_horas) AS mean_hours,
    max(duracion_horas) AS max_hours
FROM valid_complaints
GROUP BY ALL
