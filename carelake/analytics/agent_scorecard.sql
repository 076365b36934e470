-- Volume, times and outcomes per call-centre agent.
-- uses: clean_calls
SELECT
    agente,
    count(*) AS calls,
    avg(tiempo_espera_seg) AS avg_wait_sec,
    avg(tiempo_atencion_seg) AS avg_talk_sec,
    median(tiempo_atencion_seg) AS median_talk_sec,
    100 * count(*) FILTER (resultado = 'resuelto') / count(*) AS resolved_pct,
    100 * count(*) FILTER (resultado = 'escalado') / count(*) AS escalated_pct,
    100 * count(*) FILTER (resultado = 'abandonado') / count(*) AS abandoned_pct,
    rank() OVER (ORDER BY resolved_pct DESC) AS resolved_rank
FROM clean_calls
WHERE agente IS NOT NULL
GROUP BY agente
