-- Run status per batch: Pass when any row was accepted.
WITH tagged AS (
  SELECT regexp_extract(source_file, '^s3://([^/]+)/validated-files/pass/([^/]+)/', 1) AS bucket,
         regexp_extract(source_file, '^s3://([^/]+)/validated-files/pass/([^/]+)/', 2) AS batch_folder,
         (name IS NULL AND address IS NULL)
         OR (bedroom_limit IS NOT NULL AND NOT regexp_full_match(bedroom_limit, '[0-9]*'))
         OR (guest_limit IS NOT NULL AND NOT regexp_full_match(guest_limit, '[0-9]*')) AS rejected
  FROM listing_records)
SELECT bucket, batch_folder,
       CASE WHEN count(*) FILTER (WHERE NOT rejected) > 0 THEN 'Pass' ELSE 'Fail' END AS status,
       count(*) FILTER (WHERE NOT rejected) AS accepted_rows, count(*) FILTER (WHERE rejected) AS rejected_rows
FROM tagged GROUP BY ALL
