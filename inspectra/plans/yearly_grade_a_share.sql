-- Per visit year and trimmed borough: visits with a known grade, A grades and their percentage.
SELECT CAST(year(i.inspection_date) AS INTEGER) AS year,
       coalesce(nullif(trim(r.boro), ''), 'Unknown') AS boro,
       count(*) AS graded_visits,
       count(*) FILTER (WHERE upper(trim(i.grade)) = 'A') AS grade_a_visits,
       ((2000 * count(*) FILTER (WHERE upper(trim(i.grade)) = 'A') + count(*)) // (2 * count(*))) / 10.0 AS pct_grade_a
FROM inspections i JOIN restaurants r ON r.camis = i.camis
WHERE i.inspection_date IS NOT NULL AND upper(trim(i.grade)) IN ('A', 'B', 'C', 'Z', 'P', 'N')
GROUP BY 1, 2
