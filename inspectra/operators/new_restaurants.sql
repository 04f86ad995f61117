-- First-row establishments of the feed whose camis the store does not hold.
WITH f AS (
  SELECT camis, dba, boro, phone FROM inspection_feed WHERE camis IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY camis ORDER BY _file, _seq) = 1)
SELECT * FROM f WHERE camis NOT IN (SELECT camis FROM restaurants WHERE camis IS NOT NULL)
