-- Lineage id stamped with the run time 2026-07-01 06:00:00.
SELECT DISTINCT source_file,
       regexp_replace(regexp_extract(source_file, '([^/]*)$', 1), '\.csv$', '') || '_20260701060000' AS Data_Lineage_ID
FROM listing_records
