-- The landed intake channels that the catalog does not have.
SELECT DISTINCT canal_ingreso
FROM reclamos_raw
WHERE canal_ingreso NOT IN (
    'call_center', 'app_movil', 'portal_web', 'redes_sociales', 'tienda_fisica', 'desconocido'
)
