-- Per raw column: rows, NULLs, blank values (empty or whitespace only), exact distinct values, longest value.
WITH v AS (
  SELECT 'source_file' AS column_name, source_file AS value FROM listing_records
  UNION ALL SELECT 'name' AS column_name, name AS value FROM listing_records
  UNION ALL SELECT 'address' AS column_name, address AS value FROM listing_records
  UNION ALL SELECT 'listing_type' AS column_name, listing_type AS value FROM listing_records
  UNION ALL SELECT 'bedroom_limit' AS column_name, bedroom_limit AS value FROM listing_records
  UNION ALL SELECT 'guest_limit' AS column_name, guest_limit AS value FROM listing_records
  UNION ALL SELECT 'expiration_date' AS column_name, expiration_date AS value FROM listing_records
  UNION ALL SELECT 'location' AS column_name, location AS value FROM listing_records
  UNION ALL SELECT 'grid_x' AS column_name, grid_x AS value FROM listing_records
  UNION ALL SELECT 'grid_y' AS column_name, grid_y AS value FROM listing_records
)
SELECT column_name, count(*) AS rows, count(*) FILTER (WHERE value IS NULL) AS nulls,
       count(*) FILTER (WHERE value IS NOT NULL AND regexp_full_match(value, '[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS blanks,
       count(DISTINCT value) AS distinct_values, CAST(max(length(value)) AS INTEGER) AS max_chars
FROM v GROUP BY column_name
