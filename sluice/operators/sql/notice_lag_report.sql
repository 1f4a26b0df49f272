-- Per batch folder: objects, missing notices, notices over an hour late, worst lag in seconds.
SELECT bucket, split_part(object_key, '/', 2) AS batch_folder, count(*) AS n_objects,
       count(*) FILTER (WHERE noticed_at IS NULL) AS no_notice,
       count(*) FILTER (WHERE date_diff('microsecond', uploaded_at, noticed_at) > 3600000000) AS late_notices,
       CAST(floor(max(date_diff('microsecond', uploaded_at, noticed_at)) / 1000000) AS BIGINT) AS max_lag_seconds
FROM landed_objects
WHERE starts_with(object_key, 'input/') AND NOT ends_with(object_key, '/')
GROUP BY ALL
