-- Per establishment with visits: visits, scored visits, rounded mean score, latest date.
SELECT camis, count(*) AS visits, count(score) AS scored_visits, CASE WHEN count(score) > 0 THEN sign(sum(score)) * ((20 * abs(sum(score)) + count(score)) // (2 * count(score))) / 10.0 END AS avg_score,
       max(inspection_date) AS last_inspection_date
FROM inspections GROUP BY camis
