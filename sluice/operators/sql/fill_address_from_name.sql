-- A missing address takes the cleaned name.
SELECT DISTINCT name AS Name, address AS Address, coalesce(address, array_to_string([upper(w[1]) || lower(w[2:]) FOR w IN string_split(lower(trim(regexp_replace(name, '^[0-9]+', ''), ' ')), ' ')], ' ')) AS address_out
FROM listing_records
