-- Input files no gate run could see.
WITH last_runs AS (
  SELECT bucket, strftime(triggered_at, '%d%m%Y') AS batch_folder, max(triggered_at) AS last_run_at
  FROM gate_runs WHERE bucket IS NOT NULL AND bucket <> '' GROUP BY ALL
), objs AS (
  SELECT object_id, bucket, object_key, split_part(object_key, '/', 2) AS batch_folder, uploaded_at
  FROM landed_objects WHERE starts_with(object_key, 'input/') AND NOT ends_with(object_key, '/')
)
SELECT o.object_id, o.bucket, o.object_key, o.batch_folder, o.uploaded_at, r.last_run_at,
       CASE WHEN r.last_run_at IS NULL THEN 'no_run' ELSE 'after_last_run' END AS kind
FROM objs o LEFT JOIN last_runs r USING (bucket, batch_folder)
WHERE r.last_run_at IS NULL OR o.uploaded_at > r.last_run_at
