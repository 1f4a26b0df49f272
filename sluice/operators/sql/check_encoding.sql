-- Every line of a file must be valid UTF-8; the first bad line is reported.
SELECT object_id,
       min(CASE WHEN try(decode(raw)) IS NULL THEN line_no END) IS NULL AS ok,
       min(CASE WHEN try(decode(raw)) IS NULL THEN line_no END) AS first_bad_line,
       CASE WHEN min(CASE WHEN try(decode(raw)) IS NULL THEN line_no END) IS NOT NULL THEN 'Invalid encoding' END AS reason
FROM landed_lines
GROUP BY object_id
