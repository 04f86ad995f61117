-- Mean score of each area over the mean expected from its visits' types and cuisines.
WITH v AS (
  SELECT i.score, nullif(trim(r.boro, ' '), '') AS boro, nullif(trim(r.nta, ' '), '') AS nta,
         avg(i.score) OVER (PARTITION BY coalesce(lower(trim(i.inspection_type, ' ')), ''), coalesce(lower(trim(r.cuisine_description, ' ')), '')) AS expected
  FROM inspections i JOIN restaurants r ON r.camis = i.camis WHERE i.score IS NOT NULL),
a AS (
  SELECT 'borough' AS level, boro AS area, score, expected FROM v
  UNION ALL SELECT 'neighbourhood', nta, score, expected FROM v)
SELECT level, area, count(*) AS visits, avg(score) AS avg_score, avg(expected) AS expected_score,
       CASE WHEN avg(expected) <> 0 THEN avg(score) / avg(expected) END AS strictness
FROM a WHERE area IS NOT NULL GROUP BY level, area
