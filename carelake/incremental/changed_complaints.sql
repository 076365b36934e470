-- The complaints whose latest change leaves them valid or open, cleaned.
-- uses: timed_changes, type_catalog
WITH latest AS (
    FROM timed_changes
    QUALIFY row_number() OVER (PARTITION BY id_reclamo ORDER BY fecha_cambio DESC, id_cambio DESC) = 1
)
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
    csat_score,
    id_cambio AS last_change
FROM latest
LEFT JOIN type_catalog ON spelling = lower(trim(latest.tipo_reclamo, ' '))
WHERE NOT borrado
    AND id_cliente IS NOT NULL
    AND opened IS NOT NULL
    AND (latest.fecha_cierre IS NULL OR closed >= opened + INTERVAL 18 SECOND)
