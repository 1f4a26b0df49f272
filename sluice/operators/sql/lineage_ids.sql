-- Lineage id of each source file: its base name without '.csv'.
SELECT DISTINCT source_file, regexp_replace(regexp_extract(source_file, '([^/]*)$', 1), '\.csv$', '') AS Data_Lineage_ID
FROM listing_records
