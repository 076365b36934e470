-- Each dropped complaint's first row that is usable with its times mended, or nulls if none is.
-- uses: assessed_complaints, valid_and_open_complaints, type_catalog
WITH dropped AS (
    SELECT * EXCLUDE (opened, closed, reason)
    FROM assessed_complaints ANTI JOIN valid_and_open_complaints USING (id_reclamo)
    WHERE id_reclamo IS NOT NULL
),
mended_times AS (
    SELECT
        text,
        CASE
            WHEN regexp_matches(bare, '^\d{4}-\d\d-\d\dT') THEN bare[:10] || ' ' || bare[12:]
            WHEN regexp_matches(bare, '^\d\d/\d\d/\d{4}')
                THEN bare[7:10] || '-' || bare[4:5] || '-' || bare[:2] || bare[11:]
            ELSE bare
        END AS mended,
        try_strptime(
            regexp_extract(mended, '^\d{4}-\d\d?-\d\d? \d\d?:\d\d?:\d\d?'), '%Y-%m-%d %H:%M:%S'
        ) AS moment
    FROM (
        SELECT text, regexp_replace(text, '^[\s\v]*', '') AS bare
        FROM (SELECT DISTINCT unnest([fecha_apertura, fecha_cierre]) AS text FROM dropped)
    )
    WHERE year(moment) >= 1
),
first_usable AS (
    SELECT
        id_reclamo,
        if(place = 1, 'mended', 'other_copy') AS outcome,
        id_cliente,
        opening.moment AS fecha_apertura,
        closing.moment AS fecha_cierre,
        coalesce(complaint_type, 'otro') AS tipo_reclamo,
        if(trim(canal_ingreso, ' ') <> '', canal_ingreso, 'desconocido') AS canal_ingreso,
        region,
        departamento,
        estado,
        num_reescalamientos,
        ((date_diff('second', opening.moment, closing.moment) + 18) // 36) / 100 AS duracion_horas,
        num_reescalamientos = 0 AS resuelto_primer_contacto,
        reabierto_7dias,
        csat_score
    FROM (
        SELECT *, row_number() OVER (PARTITION BY id_reclamo ORDER BY dropped) AS place FROM dropped
    ) AS landed
    JOIN mended_times AS opening ON opening.text = landed.fecha_apertura
    LEFT JOIN mended_times AS closing ON closing.text = landed.fecha_cierre
    LEFT JOIN type_catalog ON spelling = lower(trim(landed.tipo_reclamo, ' '))
    WHERE id_cliente IS NOT NULL
        AND (landed.fecha_cierre IS NULL OR closing.moment >= opening.moment + INTERVAL 18 SECOND)
    QUALIFY place = min(place) OVER (PARTITION BY id_reclamo)
)
SELECT * REPLACE (coalesce(outcome, 'lost') AS outcome)
FROM (SELECT DISTINCT id_reclamo FROM dropped) LEFT JOIN first_usable USING (id_reclamo)
