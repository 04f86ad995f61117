-- Getis-Ord Gi* of each map cell over itself and the cells that touch it.
WITH c AS (
  SELECT CAST(floor(r.latitude * 100) AS INTEGER) AS y, CAST(floor(r.longitude * 100) AS INTEGER) AS x, avg(i.score) AS a
  FROM restaurants r JOIN inspections i ON i.camis = r.camis
  WHERE r.latitude IS NOT NULL AND r.longitude IS NOT NULL AND i.score IS NOT NULL
  GROUP BY 1, 2 HAVING count(*) >= 20),
g AS (SELECT count(*) AS n, avg(a) AS m, stddev_pop(a) AS s, min(a) < max(a) AS differ FROM c),
k AS (
  SELECT c.y, c.x, c.a, count(*) AS k, sum(o.a) AS total
  FROM c JOIN c o ON abs(o.y - c.y) <= 1 AND abs(o.x - c.x) <= 1 GROUP BY 1, 2, 3)
SELECT CAST(y / 100 AS DECIMAL(10,2)) AS cell_lat, CAST(x / 100 AS DECIMAL(10,2)) AS cell_lon, a AS avg_score, CAST(k AS INTEGER) AS cells,
       CASE WHEN differ AND k < n THEN (total - k * m) / (s * sqrt((n * k - k * k) / (n - 1))) END AS z
FROM k, g
