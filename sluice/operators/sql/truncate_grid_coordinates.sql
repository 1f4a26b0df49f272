-- Grid texts truncated toward zero to an int when they are plain decimals; else the axis default.
WITH raws AS (
  SELECT 'X' AS axis, grid_x AS raw FROM listing_records
  UNION SELECT 'Y', grid_y FROM listing_records)
SELECT axis, raw,
       coalesce(CASE WHEN regexp_full_match(raw, '[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*[+-]?[0-9]+(\.[0-9]+)?[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')
                     THEN TRY_CAST(regexp_extract(raw, '([+-]?[0-9]+)', 1) AS INTEGER) END,
                CASE axis WHEN 'X' THEN 3650000 ELSE 500000 END) AS value
FROM raws
