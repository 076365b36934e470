-- The published complaints that were solved without escalation.
-- uses: overall_kpis
SELECT complaints, fcr_count, fcr_pct FROM overall_kpis
