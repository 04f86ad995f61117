-- Counts of (earlier, later) grade over consecutive dated visits with a known grade.
WITH v AS (
  SELECT camis, upper(trim(grade)) AS g,
         lag(upper(trim(grade))) OVER (PARTITION BY camis
                                       ORDER BY inspection_date, inspection_type NULLS LAST, id) AS prev_g
  FROM inspections
  WHERE inspection_date IS NOT NULL AND upper(trim(grade)) IN ('A', 'B', 'C', 'Z', 'P', 'N'))
SELECT prev_g AS from_grade, g AS to_grade, count(*) AS transitions
FROM v WHERE prev_g IS NOT NULL GROUP BY 1, 2
