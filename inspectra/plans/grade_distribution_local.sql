-- Dated visits of stored establishments per stored non-empty grade value.
SELECT i.grade, count(*) AS count
FROM inspections i JOIN restaurants r ON r.camis = i.camis
WHERE i.inspection_date IS NOT NULL AND i.grade IS NOT NULL AND i.grade <> ''
GROUP BY 1
