-- Average score and scored visits per calendar month.
SELECT CAST(date_trunc('month', i.inspection_date) AS DATE) AS month, CASE WHEN count(*) > 0 THEN sign(sum(i.score)) * ((20 * abs(sum(i.score)) + count(*)) // (2 * count(*))) / 10.0 END AS avg_score,
       count(*) AS inspections
FROM inspections i JOIN restaurants r ON r.camis = i.camis
WHERE i.score IS NOT NULL AND i.inspection_date IS NOT NULL
GROUP BY 1
