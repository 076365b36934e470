-- One customer per id, with standard place and plan text.
-- uses: assessed_customers
SELECT * EXCLUDE (reason) REPLACE (
    trim(region, ' ') AS region,
    trim(departamento, ' ') AS departamento,
    lower(trim(tipo_plan, ' ')) AS tipo_plan
)
FROM assessed_customers
WHERE reason IS NULL
