-- Rows per source file going to the accepted and the rejected set under the standard rules.
WITH tagged AS (
  SELECT source_file,
         CASE WHEN name IS NULL AND address IS NULL THEN 'Missing mandatory fields'
              WHEN bedroom_limit IS NOT NULL AND NOT regexp_full_match(bedroom_limit, '[0-9]*') THEN 'Invalid Bedroom Limit'
              WHEN guest_limit IS NOT NULL AND NOT regexp_full_match(guest_limit, '[0-9]*') THEN 'Invalid Guest Limit'
         END AS reason
  FROM listing_records)
SELECT source_file, count(*) AS total_rows, count(*) FILTER (WHERE reason IS NULL) AS accepted_rows,
       count(*) FILTER (WHERE reason IS NOT NULL) AS rejected_rows
FROM tagged GROUP BY source_file
