-- One row per violation code with description and flag from its first feed row.
SELECT violation_code, violation_description, critical_flag
FROM inspection_feed
WHERE violation_code IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY violation_code ORDER BY _file, _seq) = 1
