-- Scored visits and nearest-rank score quartiles per trimmed borough.
WITH v AS (
  SELECT coalesce(nullif(trim(r.boro), ''), 'Unknown') AS boro, i.score
  FROM inspections i JOIN restaurants r ON r.camis = i.camis WHERE i.score IS NOT NULL),
k AS (SELECT boro, score, row_number() OVER (PARTITION BY boro ORDER BY score) AS rk,
             count(*) OVER (PARTITION BY boro) AS n FROM v)
SELECT boro, max(n) AS visits,
       CAST(min(score) FILTER (WHERE rk >= greatest(ceil(n * 0.25), 1)) AS INTEGER) AS q25,
       CAST(min(score) FILTER (WHERE rk >= greatest(ceil(n * 0.5), 1)) AS INTEGER) AS q50,
       CAST(min(score) FILTER (WHERE rk >= greatest(ceil(n * 0.75), 1)) AS INTEGER) AS q75
FROM k GROUP BY boro
