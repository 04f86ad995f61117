-- The placeholder borough '0' becomes NULL.
SELECT _seq, CASE WHEN boro = '0' THEN NULL ELSE boro END AS boro
FROM inspection_feed
