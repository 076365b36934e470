-- The complaint ids that were landed more than once.
SELECT id_reclamo, count(*) AS copies FROM reclamos_raw GROUP BY id_reclamo HAVING count(*) > 1
