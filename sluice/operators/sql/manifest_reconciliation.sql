-- Announced manifest names against CSV files present in each request's validated folder.
WITH present AS (
  SELECT DISTINCT r.request_id, regexp_extract(o.object_key, '([^/]*)$', 1) AS file_name
  FROM etl_requests r JOIN landed_objects o
    ON o.bucket = r.bucket
   AND starts_with(o.object_key, r.validated_prefix || r.date_folder || '/')
   AND NOT contains(substr(o.object_key, length(r.validated_prefix || r.date_folder || '/') + 1), '/')
   AND ends_with(o.object_key, '.csv')
), manifest AS (
  SELECT DISTINCT request_id, trim(f) AS file_name
  FROM (SELECT request_id, unnest(string_split(files, ',')) AS f FROM etl_requests)
  WHERE trim(f) <> ''
), both_sides AS (
  SELECT coalesce(m.request_id, p.request_id) AS request_id, coalesce(m.file_name, p.file_name) AS file_name,
         m.file_name IS NOT NULL AS in_m, p.file_name IS NOT NULL AS in_p
  FROM manifest m FULL OUTER JOIN present p ON m.request_id = p.request_id AND m.file_name = p.file_name
), agg AS (
  SELECT request_id, count(*) FILTER (WHERE in_m) AS manifest_count, count(*) FILTER (WHERE in_p) AS present_count,
         coalesce(string_agg(file_name, ',' ORDER BY file_name) FILTER (WHERE in_m AND NOT in_p), '') AS missing,
         coalesce(string_agg(file_name, ',' ORDER BY file_name) FILTER (WHERE in_p AND NOT in_m), '') AS extra
  FROM both_sides GROUP BY request_id
)
SELECT r.request_id, coalesce(a.manifest_count, 0) AS manifest_count, coalesce(a.present_count, 0) AS present_count,
       coalesce(a.missing, '') AS missing, coalesce(a.extra, '') AS extra, coalesce(a.present_count, 0) = 0 AS fatal
FROM etl_requests r LEFT JOIN agg a USING (request_id)
