-- Raw CSV files without a clean object of the same name.
SELECT DISTINCT name FROM bucket_objects
WHERE bucket = 'raw' AND suffix(name, '.csv')
  AND name NOT IN (SELECT name FROM bucket_objects WHERE bucket = 'clean' AND name IS NOT NULL)
