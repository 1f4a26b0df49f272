-- First gate check: input files must end in '.csv' (case-sensitive).
SELECT object_id, object_key, ends_with(object_key, '.csv') AS ok,
       CASE WHEN ends_with(object_key, '.csv') THEN NULL ELSE 'Invalid file format' END AS reason
FROM landed_objects
WHERE starts_with(object_key, 'input/') AND NOT ends_with(object_key, '/')
