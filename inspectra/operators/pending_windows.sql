-- 90-day windows from the stored cursor up to 2026-01-02 that the fetch ledger lacks.
WITH b AS (SELECT coalesce(max(record_date), DATE '2020-01-01') AS s, DATE '2026-01-02' AS e FROM inspections),
w AS (
  SELECT CAST(ws AS DATE) AS window_start, least(CAST(ws AS DATE) + 89, e) AS window_end
  FROM b, unnest(generate_series(CAST(s AS TIMESTAMP), CAST(e AS TIMESTAMP) - INTERVAL 1 DAY, INTERVAL 90 DAY)) t(ws)
  WHERE s < e)
SELECT window_start, window_end, strftime(window_start, '%Y-%m-%d') || '_' || strftime(window_end, '%Y-%m-%d') || '.csv' AS name
FROM w
WHERE strftime(window_start, '%Y-%m-%d') || '_' || strftime(window_end, '%Y-%m-%d') || '.csv'
      NOT IN (SELECT name FROM fetch_ledger WHERE name IS NOT NULL)
