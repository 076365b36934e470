-- The service KPIs of the published complaints, rounded half up to two decimals.
-- uses: clean_complaints
WITH sums AS (
    SELECT
        count(*) AS complaints,
        count(*) FILTER (resuelto_primer_contacto) AS fcr_count,
        nullif(count(*), 0) AS n,
        nullif(count(csat_score), 0)::HUGEINT * 10000 AS scores,
        sum(round(duracion_horas * 100)::BIGINT) AS hundredths,
        sum(round(csat_score * 1000000)::BIGINT) AS millionths
    FROM clean_complaints
)
SELECT
    complaints,
    fcr_count,
    coalesce((20000 * fcr_count + n) // (2 * n), 0) / 100 AS fcr_pct,
    coalesce((2 * hundredths + n) // (2 * n), 0) / 100 AS ttr_hours,
    coalesce((2 * millionths + sign(millionths) * scores) // (2 * scores), 0) / 100 AS csat_avg
FROM sums
