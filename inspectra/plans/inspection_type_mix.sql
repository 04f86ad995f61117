-- Dated visits per month and trimmed inspection type (Unknown when blank), with the rounded mean score.
SELECT CAST(date_trunc('month', inspection_date) AS DATE) AS month,
       coalesce(nullif(trim(inspection_type), ''), 'Unknown') AS inspection_type,
       count(*) AS visits, count(score) AS scored_visits,
       CASE WHEN count(score) > 0
            THEN sign(sum(score)) * ((20 * abs(sum(score)) + count(score)) // (2 * count(score))) / 10.0 END AS avg_score
FROM inspections WHERE inspection_date IS NOT NULL
GROUP BY 1, 2
