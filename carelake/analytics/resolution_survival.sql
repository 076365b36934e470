-- The Kaplan-Meier share of each type's complaints that is unresolved at each age.
-- uses: valid_and_open_complaints
WITH aged AS (
    SELECT
        tipo_reclamo,
        (fecha_cierre <= '2026-01-01') IS TRUE AS is_resolved,
        if(is_resolved, fecha_cierre, TIMESTAMP '2026-01-01') AS observed_until,
        (date_diff('second', fecha_apertura, observed_until) // 86400)::INTEGER AS age_days
    FROM valid_and_open_complaints
    WHERE fecha_apertura <= '2026-01-01'
),
steps AS (
    SELECT
        tipo_reclamo,
        age_days,
        (
            SELECT count(*) FROM aged AS other
            WHERE other.tipo_reclamo = aged.tipo_reclamo AND other.age_days >= aged.age_days
        ) AS at_risk,
        count(*) AS resolved
    FROM aged
    WHERE is_resolved
    GROUP BY tipo_reclamo, age_days
)
SELECT
    *,
    product(1 - resolved / at_risk) OVER (PARTITION BY tipo_reclamo ORDER BY age_days) AS still_open
FROM steps
