-- The mean hours from opening to closing of the published complaints.
-- uses: overall_kpis
SELECT ttr_hours FROM overall_kpis
