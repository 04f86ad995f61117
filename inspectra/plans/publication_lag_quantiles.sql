-- Feed rows with both dates readable and nearest-rank lag quantiles per visit year from 2020.
WITH d AS (SELECT CASE WHEN regexp_matches(inspection_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(substring(inspection_date, 1, 10), '%Y-%m-%d') AS DATE) WHEN regexp_matches(inspection_date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN CAST(try_strptime(inspection_date, '%m/%d/%Y') AS DATE) END AS d, CASE WHEN regexp_matches(record_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(substring(record_date, 1, 10), '%Y-%m-%d') AS DATE) WHEN regexp_matches(record_date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN CAST(try_strptime(record_date, '%m/%d/%Y') AS DATE) END AS r FROM inspection_feed),
v AS (SELECT CAST(year(d) AS INTEGER) AS year, CAST(r - d AS INTEGER) AS lag FROM d
      WHERE d IS NOT NULL AND r IS NOT NULL AND year(d) >= 2020),
k AS (SELECT year, lag, row_number() OVER (PARTITION BY year ORDER BY lag) AS rk,
             count(*) OVER (PARTITION BY year) AS n FROM v)
SELECT year, max(n) AS rows,
       CAST(min(lag) FILTER (WHERE rk >= greatest(ceil(n * 0.5), 1)) AS INTEGER) AS p50,
       CAST(min(lag) FILTER (WHERE rk >= greatest(ceil(n * 0.9), 1)) AS INTEGER) AS p90,
       CAST(min(lag) FILTER (WHERE rk >= greatest(ceil(n * 0.99), 1)) AS INTEGER) AS p99
FROM k GROUP BY year
