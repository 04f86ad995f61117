-- One establishment per camis, all 16 columns from its first feed row by (_file, _seq).
SELECT camis, dba, boro, building, street, zipcode, phone, cuisine_description, latitude, longitude,
       community_board, council_district, census_tract, bin, bbl, nta
FROM inspection_feed
WHERE camis IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY camis ORDER BY _file, _seq) = 1
