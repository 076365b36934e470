-- Every complaint type as typed, numbered in sorted order.
SELECT tipo_reclamo, row_number() OVER (ORDER BY tipo_reclamo) AS value_position
FROM (SELECT DISTINCT tipo_reclamo FROM reclamos_raw WHERE tipo_reclamo IS NOT NULL)
