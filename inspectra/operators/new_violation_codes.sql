-- Codes cited in the feed but absent from the stored code list, from their first row.
WITH f AS (
  SELECT violation_code, violation_description, critical_flag FROM inspection_feed
  WHERE violation_code IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY violation_code ORDER BY _file, _seq) = 1)
SELECT * FROM f
WHERE violation_code NOT IN (SELECT violation_code FROM violations WHERE violation_code IS NOT NULL)
