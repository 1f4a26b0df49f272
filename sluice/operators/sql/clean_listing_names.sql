-- Leading ASCII digits removed, spaces trimmed, each space-separated word capitalised.
SELECT DISTINCT name AS Name, array_to_string([upper(w[1]) || lower(w[2:]) FOR w IN string_split(lower(trim(regexp_replace(name, '^[0-9]+', ''), ' ')), ' ')], ' ') AS clean FROM listing_records
