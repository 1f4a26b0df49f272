-- Keys stored more than once.
SELECT bucket, object_key, count(*) AS n_versions, count(DISTINCT etag) AS n_etags,
       min(uploaded_at) AS first_uploaded_at, max(uploaded_at) AS last_uploaded_at,
       arg_max(object_id, (uploaded_at, object_id)) AS latest_object_id
FROM landed_objects
WHERE NOT ends_with(object_key, '/')
GROUP BY bucket, object_key
HAVING count(*) >= 2
