-- The clean calls as they come back from CSV, where empty text is null.
-- uses: clean_calls
SELECT * REPLACE (
    nullif(id_atencion, '') AS id_atencion,
    nullif(id_cliente, '') AS id_cliente,
    nullif(agente, '') AS agente,
    nullif(resultado, '') AS resultado
)
FROM clean_calls
