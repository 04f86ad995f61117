-- Raw CSV files created (else updated) within 23 hours before 2026-01-02 06:00 UTC.
SELECT DISTINCT name FROM bucket_objects
WHERE bucket = 'raw' AND suffix(name, '.csv')
  AND coalesce(created_at, updated_at) >= TIMESTAMPTZ '2026-01-02 06:00:00+00' - INTERVAL 23 HOUR
