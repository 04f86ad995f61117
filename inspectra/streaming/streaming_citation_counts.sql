-- Citations per violation code over the whole feed, repeated rows counted each time.
SELECT violation_code, count(*) AS citations
FROM inspection_feed WHERE violation_code IS NOT NULL GROUP BY 1
