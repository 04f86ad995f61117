-- Dated visits of stored establishments per trimmed upper-cased known grade.
SELECT upper(trim(i.grade)) AS grade, count(*) AS count
FROM inspections i JOIN restaurants r ON r.camis = i.camis
WHERE i.inspection_date IS NOT NULL AND upper(trim(i.grade)) IN ('A', 'B', 'C', 'Z', 'P', 'N')
GROUP BY 1
