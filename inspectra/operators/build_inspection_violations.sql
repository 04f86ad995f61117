-- Distinct fully keyed (visit, violation code) citations.
SELECT DISTINCT camis, inspection_date, inspection_type, violation_code
FROM inspection_feed
WHERE camis IS NOT NULL AND inspection_date IS NOT NULL AND inspection_type IS NOT NULL
  AND violation_code IS NOT NULL
