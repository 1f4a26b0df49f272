-- Input files need a header and one more record; zero-byte files have no lines.
SELECT o.object_id, coalesce(l.n, 0) AS n_records, coalesce(l.n, 0) >= 2 AS ok,
       CASE WHEN coalesce(l.n, 0) < 2 THEN 'Empty file or no data rows' END AS reason
FROM landed_objects o
LEFT JOIN (SELECT object_id, count(*) AS n FROM landed_lines GROUP BY object_id) l ON l.object_id = o.object_id
WHERE starts_with(o.object_key, 'input/') AND NOT ends_with(o.object_key, '/')
