-- A NULL inspection or grade date filled from the other, using the original values.
SELECT _seq, coalesce(inspection_date, grade_date) AS inspection_date,
       coalesce(grade_date, inspection_date) AS grade_date
FROM inspection_feed
