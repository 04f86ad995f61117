-- The 25 worst trimmed cuisines by rounded average among those with 20 or more scored visits.
SELECT trim(r.cuisine_description) AS cuisine, CASE WHEN count(*) > 0 THEN sign(sum(i.score)) * ((20 * abs(sum(i.score)) + count(*)) // (2 * count(*))) / 10.0 END AS avg_score, count(*) AS inspections
FROM inspections i JOIN restaurants r ON r.camis = i.camis
WHERE i.score IS NOT NULL AND i.inspection_date IS NOT NULL
  AND r.cuisine_description IS NOT NULL AND trim(r.cuisine_description) <> ''
GROUP BY 1
HAVING count(*) >= 20
ORDER BY avg_score DESC, cuisine
LIMIT 25
