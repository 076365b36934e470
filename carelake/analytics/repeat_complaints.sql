-- Per complaint, those of the same customer and type opened within a week after its closing.
-- uses: valid_complaints
SELECT
    this.id_reclamo,
    count(later.id_reclamo) AS followers,
    first(later.id_reclamo ORDER BY later.fecha_apertura, later.id_reclamo) AS next_id,
    min(date_diff('second', this.fecha_cierre, later.fecha_apertura)) AS gap_seconds,
    this.reabierto_7dias = (followers > 0) AS flag_agrees
FROM valid_complaints AS this
LEFT JOIN valid_complaints AS later
    ON later.id_cliente = this.id_cliente
    AND later.tipo_reclamo = this.tipo_reclamo
    AND later.fecha_apertura > this.fecha_cierre
    AND later.fecha_apertura <= this.fecha_cierre + INTERVAL 168 HOUR
GROUP BY this.id_reclamo, this.reabierto_7dias
