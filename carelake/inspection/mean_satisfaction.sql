-- The mean satisfaction score of the published complaints.
-- uses: overall_kpis
SELECT csat_avg FROM overall_kpis
