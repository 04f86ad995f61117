-- Rows that carry both an establishment id and a name.
SELECT _seq FROM inspection_feed WHERE camis IS NOT NULL AND dba IS NOT NULL
