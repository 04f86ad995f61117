-- Per neighbourhood code: establishments, scored visits, exact mean score.
WITH s AS (SELECT camis, sum(score) AS s, count(score) AS n FROM inspections GROUP BY camis)
SELECT r.nta, count(*) AS restaurants, CAST(coalesce(sum(s.n), 0) AS BIGINT) AS scored_visits,
       CASE WHEN coalesce(sum(s.n), 0) > 0 THEN CAST(sum(s.s) AS DOUBLE) / sum(s.n) END AS avg_score
FROM restaurants r LEFT JOIN s ON s.camis = r.camis
WHERE r.nta IS NOT NULL
GROUP BY r.nta
