-- White-space runs collapsed to one space and ends trimmed in every data column.
SELECT _seq, trim(regexp_replace(COLUMNS(* EXCLUDE (_file, _seq)), '[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), ' ')
FROM inspection_feed
