-- Rows the standard rules accept although name and address hold only whitespace.
SELECT source_file, name AS Name, address AS Address
FROM listing_records
WHERE NOT ((name IS NULL AND address IS NULL)
           OR (bedroom_limit IS NOT NULL AND NOT regexp_full_match(bedroom_limit, '[0-9]*'))
           OR (guest_limit IS NOT NULL AND NOT regexp_full_match(guest_limit, '[0-9]*')))
  AND (name IS NULL OR regexp_full_match(name, '[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*'))
  AND (address IS NULL OR regexp_full_match(address, '[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*'))
