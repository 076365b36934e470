-- Each complaint followed from repeat to repeat, to the last one.
-- uses: valid_complaints, repeat_complaints
WITH RECURSIVE chains AS (
    SELECT id_reclamo, id_reclamo AS final_id, 0::BIGINT AS hops
    FROM repeat_complaints
    WHERE next_id IS NULL
    UNION ALL
    SELECT earlier.id_reclamo, final_id, hops + 1
    FROM chains
    JOIN repeat_complaints AS earlier ON earlier.next_id = chains.id_reclamo
)
SELECT
    chains.*,
    ending.fecha_cierre AS final_close,
    date_diff('second', beginning.fecha_apertura, final_close) / 3600 AS total_hours
FROM chains
JOIN valid_complaints AS beginning ON beginning.id_reclamo = chains.id_reclamo
JOIN valid_complaints AS ending ON ending.id_reclamo = final_id
