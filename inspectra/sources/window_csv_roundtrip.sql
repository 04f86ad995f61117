-- The feed as it reads back from window CSVs: every value unchanged, empty strings as NULL.
SELECT _file, _seq, nullif(camis, '') AS camis, nullif(dba, '') AS dba, nullif(boro, '') AS boro, nullif(building, '') AS building, nullif(street, '') AS street, nullif(zipcode, '') AS zipcode, nullif(phone, '') AS phone, nullif(cuisine_description, '') AS cuisine_description, nullif(inspection_date, '') AS inspection_date, nullif(action, '') AS action, nullif(violation_code, '') AS violation_code, nullif(violation_description, '') AS violation_description, nullif(critical_flag, '') AS critical_flag, nullif(score, '') AS score, nullif(grade, '') AS grade, nullif(grade_date, '') AS grade_date, nullif(record_date, '') AS record_date, nullif(inspection_type, '') AS inspection_type, nullif(latitude, '') AS latitude, nullif(longitude, '') AS longitude, nullif(community_board, '') AS community_board, nullif(council_district, '') AS council_district, nullif(census_tract, '') AS census_tract, nullif(bin, '') AS bin, nullif(bbl, '') AS bbl, nullif(nta, '') AS nta, nullif(location, '') AS location
FROM inspection_feed
