-- Correlation across neighbourhoods of establishment count and mean score.
WITH s AS (SELECT camis, sum(score) AS s, count(score) AS n FROM inspections GROUP BY camis),
d AS (
  SELECT r.nta, count(*) AS restaurants,
         CASE WHEN coalesce(sum(s.n), 0) > 0 THEN CAST(sum(s.s) AS DOUBLE) / sum(s.n) END AS avg_score
  FROM restaurants r LEFT JOIN s ON s.camis = r.camis WHERE r.nta IS NOT NULL GROUP BY r.nta)
SELECT count(*) AS areas,
       CASE WHEN count(*) >= 2 AND var_pop(restaurants) > 0 AND var_pop(avg_score) > 0
            THEN corr(restaurants, avg_score) END AS correlation
FROM d WHERE avg_score IS NOT NULL
