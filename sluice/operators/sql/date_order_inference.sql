-- Per file, votes for day-first or month-first dates from values only one reading allows.
WITH v AS (
  SELECT source_file, trim(expiration_date) AS t,
         regexp_matches(trim(expiration_date), '^([0-9]{1,2})/([0-9]{1,2})/[0-9]{4}') OR regexp_matches(trim(expiration_date), '^([0-9]{1,2})-([0-9]{1,2})-[0-9]{4}') AS m
  FROM listing_records)
, p AS (
  SELECT source_file, m,
         CASE WHEN m THEN CAST(regexp_extract(t, '^([0-9]{1,2})[/-]', 1) AS INT) END AS a,
         CASE WHEN m THEN CAST(regexp_extract(t, '^[0-9]{1,2}[/-]([0-9]{1,2})', 1) AS INT) END AS b
  FROM v)
SELECT source_file,
       count(*) FILTER (WHERE m AND a > 12 AND b <= 12) AS day_votes,
       count(*) FILTER (WHERE m AND b > 12 AND a <= 12) AS month_votes,
       CASE WHEN count(*) FILTER (WHERE m AND a > 12 AND b <= 12) > count(*) FILTER (WHERE m AND b > 12 AND a <= 12) THEN 'day_first'
            WHEN count(*) FILTER (WHERE m AND a > 12 AND b <= 12) < count(*) FILTER (WHERE m AND b > 12 AND a <= 12) THEN 'month_first'
            ELSE 'unknown' END AS "order"
FROM p GROUP BY source_file
