-- Latest stored publication date with the load and fetch fallbacks.
SELECT coalesce(max(record_date), DATE '2000-01-01') AS load_cursor,
       coalesce(max(record_date), DATE '2020-01-01') AS fetch_cursor
FROM inspections
