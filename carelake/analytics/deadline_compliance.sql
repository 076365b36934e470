-- How complaints stand at the as-of time against a deadline of 15 working days.
-- uses: valid_and_open_complaints
WITH deadlines AS (
    SELECT fecha_apertura, fecha_cierre, tipo_reclamo, fecha_apertura::DATE + later::INT AS due
    FROM valid_and_open_complaints, range(1, 30) AS following_days (later)
    WHERE isodow(due) <= 5 AND fecha_apertura <= TIMESTAMP '2026-01-01'
    QUALIFY row_number() OVER (PARTITION BY id_reclamo ORDER BY later) = 15
),
judged AS (
    SELECT *, CASE
        WHEN fecha_cierre <= TIMESTAMP '2026-01-01'
            THEN if(fecha_cierre::DATE <= due, 'on_time', 'late')
        ELSE if(due < DATE '2026-01-01', 'overdue', 'pending')
    END AS outcome
    FROM deadlines
)
SELECT
    date_trunc('month', fecha_apertura)::DATE AS month_start,
    tipo_reclamo,
    count(*) FILTER (outcome = 'on_time') AS on_time,
    count(*) FILTER (outcome = 'late') AS late,
    count(*) FILTER (outcome = 'overdue') AS overdue,
    count(*) FILTER (outcome = 'pending') AS pending,
    100 * on_time / nullif(on_time + late + overdue, 0) AS on_time_pct
FROM judged
GROUP BY month_start, tipo_reclamo
