-- Latest stored change time over the four store tables.
SELECT max(t) AS last_updated FROM (
  SELECT created_at AS t FROM restaurants UNION ALL SELECT updated_at FROM restaurants
  UNION ALL SELECT created_at FROM violations UNION ALL SELECT created_at FROM inspections
  UNION ALL SELECT created_at FROM inspection_violations)
