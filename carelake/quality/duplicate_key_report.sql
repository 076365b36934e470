-- The repeated keys of the landed tables, and the columns in which their copies disagree.
-- uses: complaints_without_nan
WITH complaints AS (
    -- Adding zero turns -0.0 into 0.0, which would otherwise differ as JSON text.
    SELECT * REPLACE (duracion_horas + 0 AS duracion_horas, csat_score + 0 AS csat_score)
    FROM complaints_without_nan
),
landed (table_name, row_key, whole_row) AS (
    SELECT 'reclamos_raw', id_reclamo, to_json(r) FROM complaints AS r
    UNION ALL SELECT 'clientes_raw', id_cliente, to_json(r) FROM clientes_raw AS r
    UNION ALL SELECT 'logs_app_raw', id_log, to_json(r) FROM logs_app_raw AS r
    UNION ALL SELECT 'call_center_raw', id_atencion, to_json(r) FROM call_center_raw AS r
),
repeated AS (
    SELECT table_name, row_key, count(*) AS copies, list(DISTINCT whole_row) AS variants
    FROM landed
    GROUP BY table_name, row_key
    HAVING count(*) > 1
)
SELECT
    table_name,
    row_key,
    copies,
    len(variants) AS versions,
    coalesce(array_to_string([
        name FOR name IN json_keys(variants[1])
        IF list_unique([json_extract(variant, name)::VARCHAR FOR variant IN variants]) > 1
    ], ','), '') AS differing_columns
FROM repeated
