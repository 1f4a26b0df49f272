-- Address and Type values with each space-separated word capitalised.
SELECT DISTINCT 'Address' AS field, address AS raw, array_to_string([upper(w[1]) || lower(w[2:]) FOR w IN string_split(lower(address), ' ')], ' ') AS value FROM listing_records WHERE address IS NOT NULL
UNION
SELECT DISTINCT 'Type', listing_type, array_to_string([upper(w[1]) || lower(w[2:]) FOR w IN string_split(lower(listing_type), ' ')], ' ') FROM listing_records WHERE listing_type IS NOT NULL
