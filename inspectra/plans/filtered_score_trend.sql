-- Monthly rounded mean score of initial cycle inspections of pizza places.
SELECT CAST(date_trunc('month', i.inspection_date) AS DATE) AS month, CASE WHEN count(i.score) > 0 THEN sign(sum(i.score)) * ((20 * abs(sum(i.score)) + count(i.score)) // (2 * count(i.score))) / 10.0 END AS avg_score,
       count(*) AS inspections
FROM inspections i JOIN restaurants r ON r.camis = i.camis
WHERE i.score IS NOT NULL AND i.inspection_date IS NOT NULL
  AND trim(i.inspection_type) IN ('Cycle / Initial Inspection') AND trim(r.cuisine_description) IN ('Pizza')
GROUP BY 1
