-- The unbroken periods in which a customer had a complaint unresolved.
-- uses: valid_complaints
WITH starts AS (
    SELECT DISTINCT id_cliente, fecha_apertura AS episode_start
    FROM valid_complaints AS this
    ANTI JOIN valid_complaints AS covering
        ON covering.id_cliente = this.id_cliente
        AND covering.fecha_apertura < this.fecha_apertura
        AND covering.fecha_cierre >= this.fecha_apertura
)
SELECT
    starts.id_cliente,
    episode_start,
    max(fecha_cierre) AS episode_end,
    count(*) AS complaints,
    count(DISTINCT tipo_reclamo) AS complaint_types,
    date_diff('second', episode_start, episode_end) / 3600 AS episode_hours
FROM valid_complaints AS complaint
ASOF JOIN starts ON starts.id_cliente = complaint.id_cliente AND fecha_apertura >= episode_start
GROUP BY starts.id_cliente, episode_start
