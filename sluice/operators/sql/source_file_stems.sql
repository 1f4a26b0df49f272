-- Base name of each source file without its '.csv' ending, with its row count.
SELECT source_file, regexp_replace(regexp_extract(source_file, '([^/]*)$', 1), '\.csv$', '') AS stem, count(*) AS rows
FROM listing_records GROUP BY source_file
