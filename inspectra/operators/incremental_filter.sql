-- Feed rows published strictly after the stored cursor.
SELECT _seq, _file FROM inspection_feed
WHERE CASE WHEN regexp_matches(record_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(substring(record_date, 1, 10), '%Y-%m-%d') AS DATE) WHEN regexp_matches(record_date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN CAST(try_strptime(record_date, '%m/%d/%Y') AS DATE) END > (SELECT coalesce(max(record_date), DATE '2000-01-01') FROM inspections)
