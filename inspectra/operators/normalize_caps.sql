-- Names, boroughs, streets and inspection types title-cased word by word, apostrophe-aware.
SELECT _seq,
  array_to_string(list_transform(
      list_filter(regexp_split_to_array(dba, '[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+'), lambda w: w <> ''),
      lambda w: regexp_replace(
        array_to_string(list_transform(string_split(lower(w), chr(39)),
                                       lambda p: upper(substring(p, 1, 1)) || substring(p, 2)), chr(39)),
        chr(39) || 'S$', chr(39) || 's')),
    ' ') AS dba,
  array_to_string(list_transform(
      list_filter(regexp_split_to_array(boro, '[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+'), lambda w: w <> ''),
      lambda w: regexp_replace(
        array_to_string(list_transform(string_split(lower(w), chr(39)),
                                       lambda p: upper(substring(p, 1, 1)) || substring(p, 2)), chr(39)),
        chr(39) || 'S$', chr(39) || 's')),
    ' ') AS boro,
  array_to_string(list_transform(
      list_filter(regexp_split_to_array(street, '[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+'), lambda w: w <> ''),
      lambda w: regexp_replace(
        array_to_string(list_transform(string_split(lower(w), chr(39)),
                                       lambda p: upper(substring(p, 1, 1)) || substring(p, 2)), chr(39)),
        chr(39) || 'S$', chr(39) || 's')),
    ' ') AS street,
  array_to_string(list_transform(
      list_filter(regexp_split_to_array(inspection_type, '[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+'), lambda w: w <> ''),
      lambda w: regexp_replace(
        array_to_string(list_transform(string_split(lower(w), chr(39)),
                                       lambda p: upper(substring(p, 1, 1)) || substring(p, 2)), chr(39)),
        chr(39) || 'S$', chr(39) || 's')),
    ' ') AS inspection_type
FROM inspection_feed
