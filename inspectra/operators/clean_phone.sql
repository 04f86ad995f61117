-- Phone numbers reduced to exactly ten ASCII digits, else NULL.
SELECT _seq,
       CASE WHEN length(regexp_replace(phone, '[^0-9]', '', 'g')) = 10
            THEN regexp_replace(phone, '[^0-9]', '', 'g') END AS phone
FROM inspection_feed
