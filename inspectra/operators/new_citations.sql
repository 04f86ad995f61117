-- (stored visit id, code) pairs cited in the feed that the store does not hold.
WITH f AS (
  SELECT DISTINCT camis, CASE WHEN regexp_matches(inspection_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(substring(inspection_date, 1, 10), '%Y-%m-%d') AS DATE) WHEN regexp_matches(inspection_date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN CAST(try_strptime(inspection_date, '%m/%d/%Y') AS DATE) END AS inspection_date, lower(trim(regexp_replace(inspection_type, '[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), ' ')) AS type_key,
         violation_code
  FROM inspection_feed WHERE camis IS NOT NULL AND violation_code IS NOT NULL),
p AS (
  SELECT DISTINCT i.id AS inspection_id, f.violation_code
  FROM f JOIN inspections i
    ON i.camis = f.camis AND i.inspection_date = f.inspection_date AND lower(trim(regexp_replace(i.inspection_type, '[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), ' ')) = f.type_key)
SELECT * FROM p
WHERE NOT EXISTS (SELECT 1 FROM inspection_violations iv
                  WHERE iv.inspection_id = p.inspection_id AND iv.violation_code = p.violation_code)
