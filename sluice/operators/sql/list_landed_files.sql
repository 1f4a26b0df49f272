-- Every stored file (folder markers excluded) with zone, batch folder, base name and size.
SELECT object_id, bucket, object_key,
       CASE WHEN starts_with(object_key, 'input/') THEN 'input'
            WHEN starts_with(object_key, 'validated-files/pass/') THEN 'pass'
            WHEN starts_with(object_key, 'validated-files/fail/') THEN 'fail'
            ELSE 'other' END AS zone,
       CASE WHEN starts_with(object_key, 'input/') THEN split_part(object_key, '/', 2)
            WHEN starts_with(object_key, 'validated-files/pass/') OR starts_with(object_key, 'validated-files/fail/')
            THEN split_part(object_key, '/', 3) END AS batch_folder,
       regexp_extract(object_key, '([^/]*)$', 1) AS file_name,
       size_bytes
FROM landed_objects
WHERE NOT ends_with(object_key, '/')
