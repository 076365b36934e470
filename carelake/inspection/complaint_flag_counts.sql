-- How many landed complaints are unclosed, escalated or reopened.
SELECT 'unclosed' AS condition, count(*) AS row_count FROM reclamos_raw WHERE fecha_cierre IS NULL
UNION ALL SELECT 'escalated', count(*) FROM reclamos_raw WHERE num_reescalamientos > 0
UNION ALL SELECT 'reopened', count(*) FROM reclamos_raw WHERE reabierto_7dias
