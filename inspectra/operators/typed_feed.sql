-- The feed with declared types: calendar days, smallint score, double coordinates; bad values NULL.
WITH n AS (SELECT _seq, inspection_date, grade_date, record_date, CASE WHEN regexp_matches(regexp_replace(score, '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(regexp_replace(score, '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS DOUBLE) END AS s, CASE WHEN regexp_matches(regexp_replace(latitude, '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(regexp_replace(latitude, '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS DOUBLE) END AS latitude, CASE WHEN regexp_matches(regexp_replace(longitude, '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(regexp_replace(longitude, '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS DOUBLE) END AS longitude FROM inspection_feed)
SELECT _seq,
  CASE WHEN regexp_matches(inspection_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(substring(inspection_date, 1, 10), '%Y-%m-%d') AS DATE) WHEN regexp_matches(inspection_date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN CAST(try_strptime(inspection_date, '%m/%d/%Y') AS DATE) END AS inspection_date,
  CASE WHEN regexp_matches(grade_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(substring(grade_date, 1, 10), '%Y-%m-%d') AS DATE) WHEN regexp_matches(grade_date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN CAST(try_strptime(grade_date, '%m/%d/%Y') AS DATE) END AS grade_date,
  CASE WHEN regexp_matches(record_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(substring(record_date, 1, 10), '%Y-%m-%d') AS DATE) WHEN regexp_matches(record_date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN CAST(try_strptime(record_date, '%m/%d/%Y') AS DATE) END AS record_date,
  CASE WHEN s = floor(s) AND s BETWEEN -32768 AND 32767 THEN CAST(s AS SMALLINT) END AS score,
  latitude, longitude
FROM n
