-- Batch folders where different input keys share a base name.
SELECT bucket, split_part(object_key, '/', 2) AS batch_folder, regexp_extract(object_key, '([^/]*)$', 1) AS file_name,
       count(DISTINCT object_key) AS n_keys, string_agg(DISTINCT object_key, ',' ORDER BY object_key) AS keys
FROM landed_objects
WHERE starts_with(object_key, 'input/') AND NOT ends_with(object_key, '/')
GROUP BY ALL
HAVING count(DISTINCT object_key) >= 2
