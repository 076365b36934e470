-- Complaints filed while an earlier one of the same customer and type was still unresolved.
-- uses: valid_and_open_complaints
SELECT
    this.id_reclamo,
    id_cliente,
    tipo_reclamo,
    earlier.id_reclamo AS earlier_id,
    date_diff('second', earlier.fecha_apertura, this.fecha_apertura) AS gap_seconds,
    this.canal_ingreso <> earlier.canal_ingreso AS other_channel
FROM valid_and_open_complaints AS this
JOIN valid_and_open_complaints AS earlier USING (id_cliente, tipo_reclamo)
WHERE (earlier.fecha_apertura, earlier.id_reclamo) < (this.fecha_apertura, this.id_reclamo)
    AND (earlier.fecha_cierre IS NULL OR earlier.fecha_cierre > this.fecha_apertura)
QUALIFY 1 = row_number() OVER (
    PARTITION BY this.id_reclamo
    ORDER BY earlier.fecha_cierre DESC NULLS FIRST, earlier.id_reclamo DESC
)
