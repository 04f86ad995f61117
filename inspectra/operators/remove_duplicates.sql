-- The first row (smallest _seq) of each group of rows repeated within one file.
SELECT min(_seq) AS _seq, _file
FROM inspection_feed
GROUP BY _file, camis, dba, boro, building, street, zipcode, phone, cuisine_description, inspection_date, action, violation_code, violation_description, critical_flag, score, grade, grade_date, record_date, inspection_type, latitude, longitude, community_board, council_district, census_tract, bin, bbl, nta, location
