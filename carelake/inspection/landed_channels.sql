-- The distinct intake channels as landed.
SELECT DISTINCT canal_ingreso FROM reclamos_raw
