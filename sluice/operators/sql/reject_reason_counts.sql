-- Rejected rows per batch and reason under the standard rules.
WITH tagged AS (
  SELECT regexp_extract(source_file, '^s3://([^/]+)/validated-files/pass/([^/]+)/', 1) AS bucket,
         regexp_extract(source_file, '^s3://([^/]+)/validated-files/pass/([^/]+)/', 2) AS batch_folder,
         CASE WHEN name IS NULL AND address IS NULL THEN 'Missing mandatory fields'
              WHEN bedroom_limit IS NOT NULL AND NOT regexp_full_match(bedroom_limit, '[0-9]*') THEN 'Invalid Bedroom Limit'
              WHEN guest_limit IS NOT NULL AND NOT regexp_full_match(guest_limit, '[0-9]*') THEN 'Invalid Guest Limit'
         END AS Reject_Reason
  FROM listing_records)
SELECT bucket, batch_folder, Reject_Reason, count(*) AS rows FROM tagged WHERE Reject_Reason IS NOT NULL GROUP BY ALL
