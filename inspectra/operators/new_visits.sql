-- Feed visit keys (camis, day, type key) not stored yet, NULL equal to NULL, with first-row score and grade.
WITH f AS (
  SELECT camis, CASE WHEN regexp_matches(inspection_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(substring(inspection_date, 1, 10), '%Y-%m-%d') AS DATE) WHEN regexp_matches(inspection_date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN CAST(try_strptime(inspection_date, '%m/%d/%Y') AS DATE) END AS inspection_date, lower(trim(regexp_replace(inspection_type, '[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), ' ')) AS type_key, score, grade
  FROM inspection_feed WHERE camis IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY camis, CASE WHEN regexp_matches(inspection_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(substring(inspection_date, 1, 10), '%Y-%m-%d') AS DATE) WHEN regexp_matches(inspection_date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN CAST(try_strptime(inspection_date, '%m/%d/%Y') AS DATE) END, lower(trim(regexp_replace(inspection_type, '[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), ' '))
                             ORDER BY _file, _seq) = 1),
s AS (SELECT DISTINCT camis, inspection_date, lower(trim(regexp_replace(inspection_type, '[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), ' ')) AS type_key FROM inspections)
SELECT * FROM f
WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.camis IS NOT DISTINCT FROM f.camis
                  AND s.inspection_date IS NOT DISTINCT FROM f.inspection_date
                  AND s.type_key IS NOT DISTINCT FROM f.type_key)
