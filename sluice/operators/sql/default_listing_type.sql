-- A missing listing type takes the default text.
SELECT DISTINCT listing_type AS Type, coalesce(listing_type, 'Default Value - B&B') AS type_out FROM listing_records
