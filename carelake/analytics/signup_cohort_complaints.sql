-- Complaint rates per sign-up month and plan.
-- uses: clean_customers, valid_and_open_complaints
WITH signups AS (
    SELECT
        id_cliente,
        tipo_plan,
        if(
            regexp_full_match(fecha_alta, '\d{4}-\d\d-\d\d') AND fecha_alta >= '0001',
            try_cast(fecha_alta AS DATE),
            NULL
        ) AS signed_up
    FROM clean_customers
)
SELECT
    date_trunc('month', signed_up)::DATE AS cohort_month,
    tipo_plan,
    count(DISTINCT id_cliente) AS customers,
    count(DISTINCT id_cliente) FILTER (id_reclamo IS NOT NULL) AS complainers,
    count(id_reclamo) AS complaints,
    1000 * complaints / customers AS per_1000,
    count(DISTINCT id_cliente) FILTER (fecha_apertura::DATE BETWEEN signed_up AND signed_up + 89)
        AS early_complainers
FROM signups
LEFT JOIN valid_and_open_complaints USING (id_cliente)
GROUP BY cohort_month, tipo_plan
