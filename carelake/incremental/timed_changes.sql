-- Each complaint change once, with NaN as null and its times read.
-- uses: readable_times
SELECT DISTINCT
    feed.* REPLACE (if(isnan(csat_score), NULL, csat_score) AS csat_score),
    opening.moment AS opened,
    closing.moment AS closed
FROM reclamos_cambios AS feed
LEFT JOIN readable_times AS opening ON opening.text = fecha_apertura
LEFT JOIN readable_times AS closing ON closing.text = fecha_cierre
