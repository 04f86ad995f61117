-- Stored objects whose names end in lower-case .csv.
SELECT bucket, name, created_at, updated_at FROM bucket_objects WHERE suffix(name, '.csv')
