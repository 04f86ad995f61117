-- Records of windows whose every page succeeded.
WITH ok AS (SELECT window_name FROM api_pages GROUP BY 1 HAVING bool_and(http_status = 200)),
p AS (
  SELECT request_id, window_name, body FROM api_pages
  WHERE window_name IN (SELECT window_name FROM ok) AND json_type(body) = 'ARRAY'),
e AS (SELECT request_id, window_name, body, unnest(range(CAST(json_array_length(body) AS BIGINT))) AS position FROM p)
SELECT request_id, CAST(position AS INTEGER) AS position, window_name,
       json_extract_string(body, '$[' || position || ']."camis"') AS camis,
       json_extract_string(body, '$[' || position || ']."dba"') AS dba,
       json_extract_string(body, '$[' || position || ']."boro"') AS boro,
       json_extract_string(body, '$[' || position || ']."building"') AS building,
       json_extract_string(body, '$[' || position || ']."street"') AS street,
       json_extract_string(body, '$[' || position || ']."zipcode"') AS zipcode,
       json_extract_string(body, '$[' || position || ']."phone"') AS phone,
       json_extract_string(body, '$[' || position || ']."cuisine_description"') AS cuisine_description,
       json_extract_string(body, '$[' || position || ']."inspection_date"') AS inspection_date,
       json_extract_string(body, '$[' || position || ']."action"') AS action,
       json_extract_string(body, '$[' || position || ']."violation_code"') AS violation_code,
       json_extract_string(body, '$[' || position || ']."violation_description"') AS violation_description,
       json_extract_string(body, '$[' || position || ']."critical_flag"') AS critical_flag,
       json_extract_string(body, '$[' || position || ']."score"') AS score,
       json_extract_string(body, '$[' || position || ']."grade"') AS grade,
       json_extract_string(body, '$[' || position || ']."grade_date"') AS grade_date,
       json_extract_string(body, '$[' || position || ']."record_date"') AS record_date,
       json_extract_string(body, '$[' || position || ']."inspection_type"') AS inspection_type,
       json_extract_string(body, '$[' || position || ']."latitude"') AS latitude,
       json_extract_string(body, '$[' || position || ']."longitude"') AS longitude,
       json_extract_string(body, '$[' || position || ']."community_board"') AS community_board,
       json_extract_string(body, '$[' || position || ']."council_district"') AS council_district,
       json_extract_string(body, '$[' || position || ']."census_tract"') AS census_tract,
       json_extract_string(body, '$[' || position || ']."bin"') AS bin,
       json_extract_string(body, '$[' || position || ']."bbl"') AS bbl,
       json_extract_string(body, '$[' || position || ']."nta"') AS nta,
       json_extract_string(body, '$[' || position || ']."location"') AS location
FROM e
