-- Scored visits per five-point bucket.
SELECT CAST(5 * floor(score / 5) AS INTEGER) AS bucket_start, count(*) AS visits
FROM inspections WHERE score IS NOT NULL GROUP BY 1
