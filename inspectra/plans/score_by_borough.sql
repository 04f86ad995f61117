-- Average score (one decimal, halves away from zero) and scored visits per trimmed borough.
SELECT trim(r.boro) AS boro, CASE WHEN count(*) > 0 THEN sign(sum(i.score)) * ((20 * abs(sum(i.score)) + count(*)) // (2 * count(*))) / 10.0 END AS avg_score, count(*) AS inspections
FROM inspections i JOIN restaurants r ON r.camis = i.camis
WHERE i.score IS NOT NULL AND i.inspection_date IS NOT NULL AND r.boro IS NOT NULL AND trim(r.boro) <> ''
GROUP BY 1
