"""Cleaning of accepted records and the two output projections.

``accepted_listings`` is the typed, cleaned output; ``rejected_listings``
keeps the raw values with the reject reason. Both are single projections.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.contract import Contract
from sluice.functions.dates import date_or_default, parse_dates
from sluice.functions.numbers import digits_to_int, split_lat_lon, truncate_to_int
from sluice.functions.paths import file_stem
from sluice.functions.text import clean_name, fill_constant, fill_from
from sluice.operators.rules import REASON
from sluice.presets import LISTINGS

LINEAGE = "Data_Lineage_ID"
EXPIRY = "_expiry"


def _c(contract: Contract, header: str) -> Column:
    return F.col(contract.column(header))


def with_expiry(df: DataFrame, contract: Contract = LISTINGS, out: str = EXPIRY) -> DataFrame:
    """Add the parsed date column (struct<value, format_no>) of the record's date field."""
    return parse_dates(df, contract.column(contract.date_header), out, contract.date_formats)


def cleaned_columns(contract: Contract = LISTINGS, lineage: Column | None = None) -> list[Column]:
    """The accepted-row projection: cleaned text, typed limits, date, coordinates, lineage.

    Expects the parsed date in column ``_expiry`` (see ``with_expiry``)."""
    name = clean_name(_c(contract, contract.name_header))
    lat, lon = split_lat_lon(_c(contract, contract.location_header), contract.lat_default, contract.lon_default)
    gx, gy = contract.grid_headers
    dx, dy = contract.grid_defaults
    limits = [h for h, _ in contract.digit_checks]
    if lineage is None:
        lineage = file_stem(F.col("source_file"), contract.suffix)
    return [
        name.alias(contract.name_header),
        fill_from(_c(contract, contract.address_header), name).alias(contract.address_header),
        fill_constant(_c(contract, contract.type_header), contract.type_default).alias(contract.type_header),
        *[digits_to_int(_c(contract, h), contract.limit_default).alias(h) for h in limits],
        date_or_default(F.col(EXPIRY), contract.date_default).alias(contract.date_header),
        lat.alias("Loc_Latitude"),
        lon.alias("Loc_Longitude"),
        truncate_to_int(_c(contract, gx), dx).alias("GIS_Easting"),
        truncate_to_int(_c(contract, gy), dy).alias("GIS_Northing"),
        lineage.alias(LINEAGE),
    ]


def raw_columns(contract: Contract = LISTINGS) -> list[Column]:
    """The raw record columns under their header names."""
    return [F.col(c).alias(h) for h, c in zip(contract.headers, contract.record_columns)]


def accepted_listings(tagged: DataFrame, contract: Contract = LISTINGS, keep: tuple[str, ...] = ()) -> DataFrame:
    """Cleaned, typed rows of accepted records (``Reject_Reason`` NULL)."""
    accepted = with_expiry(tagged.filter(F.col(REASON).isNull()), contract)
    return accepted.select(*keep, *cleaned_columns(contract))


def rejected_listings(tagged: DataFrame, contract: Contract = LISTINGS, keep: tuple[str, ...] = ()) -> DataFrame:
    """Raw values of rejected records plus ``Reject_Reason``; no lineage."""
    return tagged.filter(F.col(REASON).isNotNull()).select(*keep, *raw_columns(contract), F.col(REASON))


def either_set(cleanable: DataFrame, cleaned: list[Column], contract: Contract = LISTINGS, keep: tuple[str, ...] = ()) -> DataFrame:
    """Each row in the form of its set: the cleaned columns in ``accepted``, or the raw ones with ``Reject_Reason`` in ``rejected``."""
    accepted = F.col(REASON).isNull()
    return cleanable.select(*keep, F.when(accepted, F.struct(*cleaned)).alias("accepted"),
                            F.when(~accepted, F.struct(*raw_columns(contract), REASON)).alias("rejected"))


def listing_sets(tagged: DataFrame, contract: Contract = LISTINGS, keep: tuple[str, ...] = ()) -> DataFrame:
    """Accepted and rejected listings side by side, as ``either_set`` gives them."""
    return either_set(with_expiry(tagged, contract), cleaned_columns(contract), contract, keep)
