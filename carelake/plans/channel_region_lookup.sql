-- The last quarter's call-centre complaints of one region, newest first.
-- uses: valid_complaints
SELECT
    id_reclamo,
    row_number() OVER (ORDER BY fecha_apertura DESC, id_reclamo) AS recency_rank,
    id_cliente,
    fecha_apertura,
    tipo_reclamo,
    estado,
    duracion_horas
FROM valid_complaints
WHERE canal_ingreso = 'call_center'
    AND region = 'Valmerí'
    AND fecha_apertura >= '2025-10-01'
    AND fecha_apertura < '2026-01-01'
