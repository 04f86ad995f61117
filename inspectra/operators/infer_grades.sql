-- A NULL grade filled from the score band: 0-13 A, 14-27 B, 28 and up C.
WITH n AS (
  SELECT _seq, grade,
         CASE WHEN regexp_matches(regexp_replace(score, '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
              THEN CAST(regexp_replace(score, '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS DOUBLE) END AS s
  FROM inspection_feed)
SELECT _seq, coalesce(grade, CASE WHEN s BETWEEN 0 AND 13 THEN 'A' WHEN s BETWEEN 14 AND 27 THEN 'B'
                                   WHEN s >= 28 THEN 'C' END) AS grade
FROM n
