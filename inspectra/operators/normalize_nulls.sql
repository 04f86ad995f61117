-- Null-like tokens become NULL in every data column of the raw feed.
SELECT _seq,
       CASE WHEN lower(regexp_replace(COLUMNS(* EXCLUDE (_file, _seq)), '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'))
                 IN ('', 'n/a', 'na', 'null', 'none', 'nil', 'nan', '#n/a', 'missing', 'unknown', '-', '--', '?')
            THEN NULL ELSE COLUMNS(* EXCLUDE (_file, _seq)) END
FROM inspection_feed
