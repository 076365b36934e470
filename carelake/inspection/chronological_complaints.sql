-- The landed complaints that were not closed before they were opened.
-- uses: assessed_complaints
SELECT id_reclamo, opened, closed FROM assessed_complaints WHERE closed >= opened
