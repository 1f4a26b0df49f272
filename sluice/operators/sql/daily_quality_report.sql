-- Per bucket and batch day: files, rows, accepted, rejected and reject rate under the standard rules.
WITH tagged AS (
  SELECT regexp_extract(source_file, '^s3://([^/]+)/validated-files/pass/([^/]+)/', 1) AS bucket,
         regexp_extract(source_file, '^s3://([^/]+)/validated-files/pass/([^/]+)/', 2) AS batch_folder,
         source_file,
         (name IS NULL AND address IS NULL)
         OR (bedroom_limit IS NOT NULL AND NOT regexp_full_match(bedroom_limit, '[0-9]*'))
         OR (guest_limit IS NOT NULL AND NOT regexp_full_match(guest_limit, '[0-9]*')) AS rejected
  FROM listing_records)
SELECT bucket, CAST(try_strptime(batch_folder, '%d%m%Y') AS DATE) AS batch_date,
       count(DISTINCT source_file) AS n_files, count(*) AS total_rows,
       count(*) FILTER (WHERE NOT rejected) AS accepted_rows, count(*) FILTER (WHERE rejected) AS rejected_rows,
       count(*) FILTER (WHERE rejected) / count(*) AS reject_rate
FROM tagged GROUP BY bucket, batch_folder
