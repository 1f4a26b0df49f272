"""Per-value views of each cleaning transform.

Each view takes the distinct raw values of one column (or pair of columns)
and shows what the transform makes of them, so a data team can review the
effect of every rule on the values actually received. ``distinct`` combines
map-side, so hot values cost one row per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.contract import Contract
from sluice.functions.dates import parse_dates
from sluice.functions.numbers import digits_ok, digits_to_int, split_lat_lon, truncate_to_int
from sluice.functions.paths import file_stem, stamped_lineage
from sluice.functions.text import clean_name, is_blank, strip_leading_digits, title_case
from sluice.presets import LISTINGS


def _col(contract: Contract, header: str) -> Column:
    return F.col(contract.column(header))


def clean_listing_names(records: DataFrame, contract: Contract = LISTINGS) -> DataFrame:
    name = _col(contract, contract.name_header)
    return (records.select(name.alias("Name")).distinct()
            .select("Name", clean_name(F.col("Name")).alias("clean")))


def fill_address_from_name(records: DataFrame, contract: Contract = LISTINGS) -> DataFrame:
    pairs = records.select(_col(contract, contract.name_header).alias("Name"),
                           _col(contract, contract.address_header).alias("Address")).distinct()
    return pairs.select("Name", "Address",
                        F.coalesce(F.col("Address"), clean_name(F.col("Name"))).alias("address_out"))


def default_listing_type(records: DataFrame, contract: Contract = LISTINGS) -> DataFrame:
    t = records.select(_col(contract, contract.type_header).alias("Type")).distinct()
    return t.select("Type", F.coalesce(F.col("Type"), F.lit(contract.type_default)).alias("type_out"))


def parse_limits(records: DataFrame, contract: Contract = LISTINGS) -> DataFrame:
    cols = [_col(contract, h).alias("raw") for h, _ in contract.digit_checks]
    raws = records.select(cols[0])
    for c in cols[1:]:
        raws = raws.union(records.select(c))
    raws = raws.distinct()
    return raws.select("raw", digits_ok(F.col("raw")).alias("valid"),
                       digits_to_int(F.col("raw"), contract.limit_default).alias("value"))


def parse_expiration_dates(records: DataFrame, contract: Contract = LISTINGS) -> DataFrame:
    raws = records.select(_col(contract, contract.date_header).alias("raw")).distinct()
    parsed = F.col("parsed")
    return parse_dates(raws, "raw", "parsed", contract.date_formats).select("raw",
                       F.coalesce(parsed["value"], F.lit(contract.date_default).cast("date")).alias("value"),
                       parsed["format_no"].alias("format_no"))


def split_coordinates(records: DataFrame, contract: Contract = LISTINGS) -> DataFrame:
    locs = records.select(_col(contract, contract.location_header).alias("Location")).distinct()
    lat, lon = split_lat_lon(F.col("Location"), contract.lat_default, contract.lon_default)
    return locs.select("Location", lat.alias("Loc_Latitude"), lon.alias("Loc_Longitude"))


def truncate_grid_coordinates(records: DataFrame, contract: Contract = LISTINGS) -> DataFrame:
    parts = []
    for header, default in zip(contract.grid_headers, contract.grid_defaults):
        raws = records.select(F.lit(header).alias("axis"), _col(contract, header).alias("raw")).distinct()
        parts.append(raws.select("axis", "raw", truncate_to_int(F.col("raw"), default).alias("value")))
    return parts[0].unionByName(parts[1])


def title_case_fields(records: DataFrame, contract: Contract = LISTINGS) -> DataFrame:
    parts = []
    for header in (contract.address_header, contract.type_header):
        parts.append(records.select(F.lit(header).alias("field"), _col(contract, header).alias("raw"))
                     .filter(F.col("raw").isNotNull()))
    raws = parts[0].unionByName(parts[1]).distinct()
    return raws.select("field", "raw", title_case(F.col("raw")).alias("value"))


def cross_fill(name: Column, address: Column) -> tuple[Column, Column]:
    """Design-note fill: an empty address takes the raw name (else it is title-cased); an empty
    cleaned name takes the address without leading digits, trimmed."""
    address_out = F.when(~is_blank(address), title_case(address)).otherwise(name)
    cleaned = clean_name(name)
    name_out = F.when(~is_blank(cleaned), cleaned).otherwise(F.trim(strip_leading_digits(address_out)))
    return name_out, address_out


def cross_fill_name_address(records: DataFrame, contract: Contract = LISTINGS) -> DataFrame:
    pairs = records.select(_col(contract, contract.name_header).alias("Name"),
                           _col(contract, contract.address_header).alias("Address")).distinct()
    name_out, address_out = cross_fill(F.col("Name"), F.col("Address"))
    return pairs.select("Name", "Address", name_out.alias("name_out"), address_out.alias("address_out"))


def lineage_ids(records: DataFrame, contract: Contract = LISTINGS) -> DataFrame:
    files = records.select("source_file").distinct()
    return files.select("source_file", file_stem(F.col("source_file"), contract.suffix).alias("Data_Lineage_ID"))


def stamped_lineage_ids(records: DataFrame, run_ts, contract: Contract = LISTINGS) -> DataFrame:
    files = records.select("source_file").distinct()
    stem = file_stem(F.col("source_file"), contract.suffix)
    return files.select("source_file",
                        stamped_lineage(stem, run_ts).alias("Data_Lineage_ID"))


def source_file_stems(records: DataFrame, contract: Contract = LISTINGS) -> DataFrame:
    return (records.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"))
            .select("source_file", file_stem(F.col("source_file"), contract.suffix).alias("stem"), "rows"))
