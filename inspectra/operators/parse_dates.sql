-- Readable dates rewritten as yyyy-MM-dd HH:mm:ss; anything else kept as it was.
SELECT _seq,
  CASE WHEN regexp_matches(inspection_date, '^([0-9]{4}-[0-9]{2}-[0-9]{2})([T ]([0-9]{2}:[0-9]{2}:[0-9]{2})(\.[0-9]+)?)?$') AND try_strptime(regexp_extract(inspection_date, '^([0-9]{4}-[0-9]{2}-[0-9]{2})([T ]([0-9]{2}:[0-9]{2}:[0-9]{2})(\.[0-9]+)?)?$', 1) || ' ' || coalesce(nullif(regexp_extract(inspection_date, '^([0-9]{4}-[0-9]{2}-[0-9]{2})([T ]([0-9]{2}:[0-9]{2}:[0-9]{2})(\.[0-9]+)?)?$', 3), ''), '00:00:00'), '%Y-%m-%d %H:%M:%S') IS NOT NULL
       THEN strftime(try_strptime(regexp_extract(inspection_date, '^([0-9]{4}-[0-9]{2}-[0-9]{2})([T ]([0-9]{2}:[0-9]{2}:[0-9]{2})(\.[0-9]+)?)?$', 1) || ' ' || coalesce(nullif(regexp_extract(inspection_date, '^([0-9]{4}-[0-9]{2}-[0-9]{2})([T ]([0-9]{2}:[0-9]{2}:[0-9]{2})(\.[0-9]+)?)?$', 3), ''), '00:00:00'), '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S')
       WHEN regexp_matches(inspection_date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') AND try_strptime(inspection_date, '%m/%d/%Y') IS NOT NULL
       THEN strftime(try_strptime(inspection_date, '%m/%d/%Y'), '%Y-%m-%d %H:%M:%S')
       ELSE inspection_date END AS inspection_date,
  CASE WHEN regexp_matches(grade_date, '^([0-9]{4}-[0-9]{2}-[0-9]{2})([T ]([0-9]{2}:[0-9]{2}:[0-9]{2})(\.[0-9]+)?)?$') AND try_strptime(regexp_extract(grade_date, '^([0-9]{4}-[0-9]{2}-[0-9]{2})([T ]([0-9]{2}:[0-9]{2}:[0-9]{2})(\.[0-9]+)?)?$', 1) || ' ' || coalesce(nullif(regexp_extract(grade_date, '^([0-9]{4}-[0-9]{2}-[0-9]{2})([T ]([0-9]{2}:[0-9]{2}:[0-9]{2})(\.[0-9]+)?)?$', 3), ''), '00:00:00'), '%Y-%m-%d %H:%M:%S') IS NOT NULL
       THEN strftime(try_strptime(regexp_extract(grade_date, '^([0-9]{4}-[0-9]{2}-[0-9]{2})([T ]([0-9]{2}:[0-9]{2}:[0-9]{2})(\.[0-9]+)?)?$', 1) || ' ' || coalesce(nullif(regexp_extract(grade_date, '^([0-9]{4}-[0-9]{2}-[0-9]{2})([T ]([0-9]{2}:[0-9]{2}:[0-9]{2})(\.[0-9]+)?)?$', 3), ''), '00:00:00'), '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S')
       WHEN regexp_matches(grade_date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') AND try_strptime(grade_date, '%m/%d/%Y') IS NOT NULL
       THEN strftime(try_strptime(grade_date, '%m/%d/%Y'), '%Y-%m-%d %H:%M:%S')
       ELSE grade_date END AS grade_date,
  CASE WHEN regexp_matches(record_date, '^([0-9]{4}-[0-9]{2}-[0-9]{2})([T ]([0-9]{2}:[0-9]{2}:[0-9]{2})(\.[0-9]+)?)?$') AND try_strptime(regexp_extract(record_date, '^([0-9]{4}-[0-9]{2}-[0-9]{2})([T ]([0-9]{2}:[0-9]{2}:[0-9]{2})(\.[0-9]+)?)?$', 1) || ' ' || coalesce(nullif(regexp_extract(record_date, '^([0-9]{4}-[0-9]{2}-[0-9]{2})([T ]([0-9]{2}:[0-9]{2}:[0-9]{2})(\.[0-9]+)?)?$', 3), ''), '00:00:00'), '%Y-%m-%d %H:%M:%S') IS NOT NULL
       THEN strftime(try_strptime(regexp_extract(record_date, '^([0-9]{4}-[0-9]{2}-[0-9]{2})([T ]([0-9]{2}:[0-9]{2}:[0-9]{2})(\.[0-9]+)?)?$', 1) || ' ' || coalesce(nullif(regexp_extract(record_date, '^([0-9]{4}-[0-9]{2}-[0-9]{2})([T ]([0-9]{2}:[0-9]{2}:[0-9]{2})(\.[0-9]+)?)?$', 3), ''), '00:00:00'), '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S')
       WHEN regexp_matches(record_date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') AND try_strptime(record_date, '%m/%d/%Y') IS NOT NULL
       THEN strftime(try_strptime(record_date, '%m/%d/%Y'), '%Y-%m-%d %H:%M:%S')
       ELSE record_date END AS record_date
FROM inspection_feed
