-- The three busiest channels, each beside the KPIs of all published complaints.
-- uses: busiest_channels, overall_kpis
SELECT
    *,
    (SELECT complaints FROM overall_kpis) AS complaints,
    (SELECT fcr_count FROM overall_kpis) AS fcr_count,
    (SELECT fcr_pct FROM overall_kpis) AS fcr_pct,
    (SELECT ttr_hours FROM overall_kpis) AS ttr_hours,
    (SELECT csat_avg FROM overall_kpis) AS csat_avg
FROM busiest_channels
