-- Each landed complaint's opening and closing as written and as read.
-- uses: assessed_complaints
SELECT id_reclamo, fecha_apertura, fecha_cierre, opened, closed FROM assessed_complaints
