-- 0.01-degree cells with 20 or more scored visits and their exact mean score.
SELECT CAST(floor(r.latitude * 100) / 100 AS DECIMAL(10,2)) AS cell_lat,
       CAST(floor(r.longitude * 100) / 100 AS DECIMAL(10,2)) AS cell_lon,
       count(*) AS visits, avg(i.score) AS avg_score
FROM restaurants r JOIN inspections i ON i.camis = r.camis
WHERE r.latitude IS NOT NULL AND r.longitude IS NOT NULL AND i.score IS NOT NULL
GROUP BY 1, 2 HAVING count(*) >= 20
