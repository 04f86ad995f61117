-- Dated visits and visits with a critical citation per month and trimmed borough.
WITH crit AS (
  SELECT DISTINCT iv.inspection_id FROM inspection_violations iv
  JOIN violations v ON v.violation_code = iv.violation_code
  WHERE iv.violation_code IS NOT NULL AND trim(v.critical_flag) = 'Critical')
SELECT CAST(date_trunc('month', i.inspection_date) AS DATE) AS month,
       coalesce(nullif(trim(r.boro), ''), 'Unknown') AS boro,
       count(*) AS visits,
       count(*) FILTER (WHERE i.id IN (SELECT inspection_id FROM crit)) AS critical_visits
FROM inspections i JOIN restaurants r ON r.camis = i.camis
WHERE i.inspection_date IS NOT NULL
GROUP BY 1, 2
