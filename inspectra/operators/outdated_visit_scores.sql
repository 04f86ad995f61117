-- Stored visits whose latest later-published score differs from the stored one.
WITH f AS (
  SELECT camis, _file, _seq,
         CASE WHEN regexp_matches(inspection_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(substring(inspection_date, 1, 10), '%Y-%m-%d') AS DATE) WHEN regexp_matches(inspection_date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN CAST(try_strptime(inspection_date, '%m/%d/%Y') AS DATE) END AS day,
         CASE WHEN regexp_matches(record_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(substring(record_date, 1, 10), '%Y-%m-%d') AS DATE) WHEN regexp_matches(record_date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN CAST(try_strptime(record_date, '%m/%d/%Y') AS DATE) END AS published_on,
         lower(trim(regexp_replace(inspection_type, '[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), ' ')) AS type_key,
         CASE WHEN regexp_matches(trim(score), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND try_cast(trim(score) AS DOUBLE) = floor(try_cast(trim(score) AS DOUBLE)) AND abs(try_cast(trim(score) AS DOUBLE)) < 32768 THEN CAST(try_cast(trim(score) AS DOUBLE) AS SMALLINT) END AS published_score
  FROM inspection_feed),
later AS (
  SELECT i.id, i.camis, i.score AS stored_score, f.published_score, f.published_on,
         row_number() OVER (PARTITION BY i.id ORDER BY f.published_on DESC, f._file DESC, f._seq DESC) AS place
  FROM inspections i JOIN f ON f.camis = i.camis AND f.day = i.inspection_date
    AND f.type_key = lower(trim(regexp_replace(i.inspection_type, '[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), ' '))
  WHERE f.published_score IS NOT NULL AND f.published_on > coalesce(i.record_date, DATE '0001-01-01'))
SELECT id, camis, stored_score, published_score, published_on FROM later
WHERE place = 1 AND stored_score IS DISTINCT FROM published_score
