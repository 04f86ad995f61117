-- One visit per (camis, date, type), NULL equal to NULL, from the visit's first feed row.
SELECT camis, inspection_date, inspection_type, action, score, grade, grade_date, record_date
FROM inspection_feed
WHERE camis IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY camis, inspection_date, inspection_type ORDER BY _file, _seq) = 1
