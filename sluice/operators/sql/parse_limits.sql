-- Limit texts: valid when NULL or only ASCII digits; digits become an int (NULL on overflow), anything else 0.
WITH raws AS (SELECT bedroom_limit AS raw FROM listing_records UNION SELECT guest_limit FROM listing_records)
SELECT raw,
       raw IS NULL OR regexp_full_match(raw, '[0-9]*') AS valid,
       CASE WHEN raw IS NOT NULL AND regexp_full_match(raw, '[0-9]+')
            THEN CASE WHEN length(ltrim(raw, '0')) <= 10 AND CAST(raw AS HUGEINT) <= 2147483647 THEN CAST(raw AS INTEGER) END
            ELSE 0 END AS value
FROM raws
