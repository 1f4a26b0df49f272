"""The lodging-listings contract, the one feed this engine ships with.

All listing-specific names, texts and defaults live here.
"""

from __future__ import annotations

from sluice.contract import Contract

# The nine header names a listing file must carry (normalised form), and the
# record column each one binds to inside the engine.
LISTING_HEADERS = (
    "Name", "Address", "Type", "Bedroom Limit",
    "Guest Limit", "Expiration Date", "Location", "X", "Y",
)
LISTING_RECORD_COLUMNS = (
    "name", "address", "listing_type", "bedroom_limit",
    "guest_limit", "expiration_date", "location", "grid_x", "grid_y",
)

# Expiry date formats, tried in this order; the first that reads the text wins.
LISTING_DATE_FORMATS = (
    "MM/dd/yyyy hh:mm:ss a",
    "MM-dd-yyyy hh:mm:ss a",
    "dd/MM/yyyy",
    "dd-MM-yyyy",
    "MM/dd/yyyy HH:mm",
    "MM-dd-yyyy HH:mm",
    "dd/MM/yyyy HH:mm",
    "dd-MM-yyyy HH:mm",
)

# Gate, rule and job texts reported to users.
REASONS = {
    "bad_format": "Invalid file format",
    "bad_encoding": "Invalid encoding",
    "too_few_records": "Empty file or no data rows",
    "header_mismatch": "Header mismatch",
    "missing_mandatory": "Missing mandatory fields",
    "no_bucket": "Bucket name missing in event",
    "no_input": "No input files",
    "none_passed": "No files passed validation",
    "no_csv": "No CSV files found in validated folder.",
    "duplicate": "Duplicate record",
    "schema_mismatch": "Schema mismatch",
    "incomplete": "Incomplete record - missing fields",
    "invalid_date": "Invalid Expiration Date",
}

LISTINGS = Contract(
    headers=LISTING_HEADERS,
    record_columns=LISTING_RECORD_COLUMNS,
    any_of=("Name", "Address"),
    digit_checks=(("Bedroom Limit", "Invalid Bedroom Limit"), ("Guest Limit", "Invalid Guest Limit")),
    strict_digit_reason="Invalid Bedroom/Guest Limit",
    date_header="Expiration Date",
    date_formats=LISTING_DATE_FORMATS,
    date_default="2050-12-30",
    type_header="Type",
    type_default="Default Value - B&B",
    location_header="Location",
    lat_default=29.95,
    lon_default=-90.07,
    grid_headers=("X", "Y"),
    grid_defaults=(3650000, 500000),
    limit_default=0,
    name_header="Name",
    address_header="Address",
    reasons=REASONS,
)

# Zone prefixes of the storage layout.
INPUT_PREFIX = "input/"
PASS_PREFIX = "validated-files/pass/"
FAIL_PREFIX = "validated-files/fail/"
