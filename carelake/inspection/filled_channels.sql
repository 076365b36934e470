-- Each landed complaint's channel before and after blanks are filled in.
SELECT
    id_reclamo,
    canal_ingreso,
    if(trim(canal_ingreso, ' ') <> '', canal_ingreso, 'desconocido') AS filled
FROM reclamos_raw
