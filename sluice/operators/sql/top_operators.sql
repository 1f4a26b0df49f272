-- The twenty cleaned operator names with the most accepted rows (ties by name).
WITH accepted AS (
  SELECT name FROM listing_records
  WHERE NOT ((name IS NULL AND address IS NULL)
             OR (bedroom_limit IS NOT NULL AND NOT regexp_full_match(bedroom_limit, '[0-9]*'))
             OR (guest_limit IS NOT NULL AND NOT regexp_full_match(guest_limit, '[0-9]*')))
), cleaned AS (
  SELECT array_to_string([upper(w[1]) || lower(w[2:]) FOR w IN string_split(lower(trim(regexp_replace(name, '^[0-9]+', ''), ' ')), ' ')], ' ') AS name
  FROM accepted WHERE name IS NOT NULL
), counts AS (
  SELECT name, count(*) AS rows FROM cleaned WHERE name <> '' GROUP BY name
)
SELECT CAST(row_number() OVER (ORDER BY rows DESC, name ASC) AS INTEGER) AS rank, name, rows
FROM counts ORDER BY rank LIMIT 20
