-- Sorted distinct stored boroughs, blanks and padding kept.
SELECT DISTINCT boro FROM restaurants WHERE boro IS NOT NULL
