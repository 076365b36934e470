-- For each abandoned or call-back call, the customer's next call within 48 hours.
-- uses: clean_calls
SELECT
    this.id_atencion,
    this.resultado,
    later.id_atencion AS next_id,
    later.resultado AS next_result,
    date_diff('second', this.fecha_llamada, later.fecha_llamada) AS gap_seconds,
    later.agente = this.agente AS same_agent
FROM clean_calls AS this
LEFT JOIN clean_calls AS later
    ON later.id_cliente = this.id_cliente
    AND later.fecha_llamada > this.fecha_llamada
    AND later.fecha_llamada <= this.fecha_llamada + INTERVAL 48 HOUR
WHERE this.resultado IN ('abandonado', 'callback')
    AND this.id_cliente IS NOT NULL
    AND this.fecha_llamada IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY this.id_atencion ORDER BY gap_seconds, next_id) = 1
