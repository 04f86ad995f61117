-- Visits citing each unordered pair of different codes.
WITH c AS (SELECT DISTINCT inspection_id, violation_code FROM inspection_violations
           WHERE violation_code IS NOT NULL AND inspection_id IS NOT NULL)
SELECT a.violation_code AS code_a, b.violation_code AS code_b, count(*) AS visits
FROM c a JOIN c b ON a.inspection_id = b.inspection_id AND a.violation_code < b.violation_code
GROUP BY 1, 2
