-- Offending rows per store rule.
SELECT table_name, rule, CAST(failures AS BIGINT) AS failures FROM (
SELECT 'restaurants' AS table_name, 'pk_unique' AS rule,
       (SELECT coalesce(sum(n), 0) FROM (SELECT camis, count(*) AS n FROM restaurants GROUP BY camis)
        WHERE camis IS NULL OR n > 1) AS failures
UNION ALL SELECT 'violations', 'pk_unique',
       (SELECT coalesce(sum(n), 0) FROM (SELECT violation_code, count(*) AS n FROM violations GROUP BY 1)
        WHERE violation_code IS NULL OR n > 1)
UNION ALL SELECT 'inspections', 'pk_unique',
       (SELECT coalesce(sum(n), 0) FROM (SELECT id, count(*) AS n FROM inspections GROUP BY 1)
        WHERE id IS NULL OR n > 1)
UNION ALL SELECT 'inspections', 'camis_not_null', (SELECT count(*) FROM inspections WHERE camis IS NULL)
UNION ALL SELECT 'inspections', 'camis_reference',
       (SELECT count(*) FROM inspections i WHERE i.camis IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM restaurants r WHERE r.camis = i.camis))
UNION ALL SELECT 'inspections', 'visit_unique',
       (SELECT coalesce(sum(n), 0) FROM (
          SELECT count(*) AS n FROM inspections
          WHERE camis IS NOT NULL AND inspection_date IS NOT NULL AND inspection_type IS NOT NULL
          GROUP BY camis, inspection_date, inspection_type) WHERE n > 1)
UNION ALL SELECT 'inspections', 'score_negative', (SELECT count(*) FROM inspections WHERE score < 0)
UNION ALL SELECT 'inspection_violations', 'pk_unique',
       (SELECT coalesce(sum(n), 0) FROM (SELECT id, count(*) AS n FROM inspection_violations GROUP BY 1)
        WHERE id IS NULL OR n > 1)
UNION ALL SELECT 'inspection_violations', 'inspection_id_not_null',
       (SELECT count(*) FROM inspection_violations WHERE inspection_id IS NULL)
UNION ALL SELECT 'inspection_violations', 'inspection_reference',
       (SELECT count(*) FROM inspection_violations iv WHERE iv.inspection_id IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM inspections i WHERE i.id = iv.inspection_id))
UNION ALL SELECT 'inspection_violations', 'code_reference',
       (SELECT count(*) FROM inspection_violations iv WHERE iv.violation_code IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM violations v WHERE v.violation_code = iv.violation_code))
UNION ALL SELECT 'inspection_violations', 'pair_unique',
       (SELECT coalesce(sum(n), 0) FROM (
          SELECT count(*) AS n FROM inspection_violations
          WHERE inspection_id IS NOT NULL AND violation_code IS NOT NULL
          GROUP BY inspection_id, violation_code) WHERE n > 1)
)
