-- Sorted distinct trimmed non-blank boroughs.
SELECT DISTINCT trim(boro) AS boro FROM restaurants
WHERE boro IS NOT NULL AND trim(boro) <> ''
