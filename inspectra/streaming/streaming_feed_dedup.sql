-- One row per distinct feed row across all files: its smallest _seq and that row's file.
SELECT min(_seq) AS _seq, arg_min(_file, _seq) AS _file
FROM inspection_feed
GROUP BY camis, dba, boro, building, street, zipcode, phone, cuisine_description, inspection_date, action, violation_code, violation_description, critical_flag, score, grade, grade_date, record_date, inspection_type, latitude, longitude, community_board, council_district, census_tract, bin, bbl, nta, location
