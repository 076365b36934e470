-- The complaints that cleaning keeps, and those that are merely not closed yet, in standard form.
-- uses: assessed_complaints, type_catalog
SELECT
    id_reclamo,
    id_cliente,
    opened AS fecha_apertura,
    closed AS fecha_cierre,
    coalesce(complaint_type, 'otro') AS tipo_reclamo,
    if(trim(canal_ingreso, ' ') <> '', canal_ingreso, 'desconocido') AS canal_ingreso,
    region,
    departamento,
    estado,
    num_reescalamientos,
    ((date_diff('second', opened, closed) + 18) // 36) / 100 AS duracion_horas,
    num_reescalamientos = 0 AS resuelto_primer_contacto,
    reabierto_7dias,
    csat_score
FROM assessed_complaints AS landed
LEFT JOIN type_catalog ON spelling = lower(trim(landed.tipo_reclamo, ' '))
WHERE reason IS NULL OR (reason = 'bad_time' AND opened IS NOT NULL AND landed.fecha_cierre IS NULL)
