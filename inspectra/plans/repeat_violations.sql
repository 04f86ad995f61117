-- Per (establishment, code): consecutive dated visits that both cite the code.
WITH v AS (
  SELECT camis, id,
         lag(id) OVER (PARTITION BY camis ORDER BY inspection_date, inspection_type NULLS LAST, id) AS prev_id
  FROM inspections WHERE inspection_date IS NOT NULL),
c AS (SELECT DISTINCT inspection_id, violation_code FROM inspection_violations WHERE violation_code IS NOT NULL)
SELECT v.camis, a.violation_code, count(*) AS repeats
FROM v JOIN c a ON a.inspection_id = v.prev_id
       JOIN c b ON b.inspection_id = v.id AND b.violation_code = a.violation_code
GROUP BY 1, 2
