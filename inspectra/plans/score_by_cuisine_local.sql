-- The 25 worst stored cuisine values among those with 20 or more scored visits.
SELECT r.cuisine_description, CASE WHEN count(*) > 0 THEN sign(sum(i.score)) * ((20 * abs(sum(i.score)) + count(*)) // (2 * count(*))) / 10.0 END AS avg_score, count(*) AS total_inspections
FROM inspections i JOIN restaurants r ON r.camis = i.camis
WHERE i.score IS NOT NULL AND i.inspection_date IS NOT NULL AND r.cuisine_description IS NOT NULL
GROUP BY 1
HAVING count(*) >= 20
ORDER BY avg_score DESC, r.cuisine_description
LIMIT 25
