-- Per channel, the duration and first-contact flag that agents typed against the computed ones.
-- uses: valid_complaints, deduplicated_complaints
WITH compared AS (
    SELECT
        clean.canal_ingreso,
        clean.duracion_horas AS real_hours,
        clean.resuelto_primer_contacto AS real_flag,
        if(typed.duracion_horas > 0, typed.duracion_horas, NULL) AS typed_hours,
        typed.resuelto_primer_contacto AS typed_flag
    FROM valid_complaints AS clean
    JOIN deduplicated_complaints AS typed USING (id_reclamo)
)
SELECT
    canal_ingreso,
    count(*) AS complaints,
    count(*) - count(typed_hours) AS duration_unusable,
    count(*) FILTER (typed_hours < real_hours) AS understated,
    avg(abs(typed_hours - real_hours)) AS mean_abs_error_hours,
    count(*) FILTER (typed_flag IS NULL OR real_flag IS NULL) AS flag_unknown,
    count(*) FILTER (typed_flag AND NOT real_flag) AS flag_overclaimed,
    count(*) FILTER (real_flag AND NOT typed_flag) AS flag_underclaimed
FROM compared
GROUP BY canal_ingreso
