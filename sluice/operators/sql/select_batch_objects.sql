-- Input objects of batch folders dated 2026-01-01 to 2026-06-30 (the whole intake period).
SELECT object_id, bucket, object_key, CAST(try_strptime(split_part(object_key, '/', 2), '%d%m%Y') AS DATE) AS batch_date
FROM landed_objects
WHERE starts_with(object_key, 'input/') AND NOT ends_with(object_key, '/')
  AND regexp_matches(object_key, '^input/[0-9]{8}/')
  AND CAST(try_strptime(split_part(object_key, '/', 2), '%d%m%Y') AS DATE) BETWEEN DATE '2026-01-01' AND DATE '2026-06-30'
