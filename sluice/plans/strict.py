"""The strict profile: the design note's rules, for input that skipped the gate.

Records are the non-blank lines after each CSV file's header. The first
failing rule, in order: a repeat of an earlier record of the same file,
a file header that does not match the contract, a field count other than the
contract width, blank mandatory columns, non-digit limits, an unreadable
expiry date. Accepted rows are cleaned with title-cased address and type,
cross-filled name and address, and lineage stamped with the run timestamp;
outputs are written per input file.

Duplicate detection groups by ``(object_id, cells)`` to find each record's first
line, and then looks lines up by their own number. So a record repeated a huge
number of times is counted down by every task first, and is no hot key of a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.contract import Contract
from sluice.functions.dates import date_or_default, parse_dates
from sluice.functions.numbers import digits_to_int, split_lat_lon, truncate_to_int
from sluice.functions.paths import file_stem, stamped_lineage
from sluice.functions.text import empty_to_null, fill_constant, is_blank, title_case
from sluice.operators.cleaning import either_set
from sluice.operators.gate import audit_objects, object_summary
from sluice.operators.headers import position
from sluice.operators.rules import REASON, first_failure
from sluice.operators.transforms import cross_fill
from sluice.plans.etl import register_output_tables, save_summary
from sluice.plans.file_sinks import TARGET, gathered, write_gathered
from sluice.presets import LISTINGS
from sluice.session import saved
from sluice.sources.lines import parsed_lines

EXPIRY = "_expiry"
STRICT_KEYS = ("bucket", "batch_folder", "source", "object_id")


def strict_files(objects: DataFrame, lines: DataFrame, contract: Contract = LISTINGS) -> DataFrame:
    """CSV input files whose lines are all valid UTF-8, with their header analysis."""
    audit = audit_objects(objects, object_summary(lines, contract), contract)
    return audit.filter(F.col("object_key").endswith(contract.suffix)
                        & F.col("n_records").isNotNull() & (F.col("n_records") > 0)
                        & F.col("first_bad_line").isNull())


def data_lines(objects: DataFrame, lines: DataFrame, contract: Contract = LISTINGS) -> DataFrame:
    """Non-blank data lines of strict-profile files, split into cells, with what is known of their file's header."""
    files = strict_files(objects, lines, contract)
    positions = [position(F.col("names"), h).alias(f"_p{i}") for i, h in enumerate(contract.headers)]
    files = files.select("object_id", "bucket", "object_key", "batch_folder", "header_line", "header_ok",
                         "missing", "extra", *positions)
    return (parsed_lines(lines).join(saved(files, "strict_files"), "object_id")
            .filter((F.col("line_no") != F.col("header_line")) & ~F.col("is_blank")))


def strict_records(objects: DataFrame, lines: DataFrame, contract: Contract = LISTINGS) -> DataFrame:
    """The data lines of strict-profile files, bound by header name, with duplicate marks."""
    recs = saved(data_lines(objects, lines, contract), "data_lines")
    first = recs.groupBy("object_id", "cells").agg(F.min("line_no").alias("line_no")).select("object_id", "line_no", F.lit(True).alias("is_first"))
    recs = recs.join(first, ["object_id", "line_no"], "left")
    bound = [F.when(F.col(f"_p{i}") >= 0, empty_to_null(F.get(F.col("cells"), F.col(f"_p{i}")))).alias(c)
             for i, c in enumerate(contract.record_columns)]
    recs = recs.select("object_id", "line_no", "bucket", "batch_folder", "object_key", "cells", "n_fields",
                       "header_ok", F.col("is_first").isNull().alias("is_duplicate"), *bound)
    return parse_dates(recs, contract.column(contract.date_header), EXPIRY, contract.date_formats)


def strict_rules(contract: Contract = LISTINGS) -> list[tuple[Column, str]]:
    def col(h: str) -> Column:
        return F.col(contract.column(h))

    limits = [col(h) for h, _ in contract.digit_checks]
    bad_limit = None
    for c in limits:
        cond = ~is_blank(c) & ~F.regexp_like(c, F.lit("^[0-9]+\\z"))
        bad_limit = cond if bad_limit is None else bad_limit | cond
    all_blank = None
    for h in contract.any_of:
        all_blank = is_blank(col(h)) if all_blank is None else all_blank & is_blank(col(h))
    date = col(contract.date_header)
    unreadable = ~is_blank(date) & F.col(EXPIRY)["format_no"].isNull()
    return [
        (F.col("is_duplicate"), contract.reason("duplicate")),
        (~F.col("header_ok"), contract.reason("schema_mismatch")),
        (F.col("n_fields") != contract.width, contract.reason("incomplete")),
        (all_blank, contract.reason("missing_mandatory")),
        (bad_limit, contract.strict_digit_reason),
        (unreadable, contract.reason("invalid_date")),
    ]


def strict_reject_reasons(objects: DataFrame, lines: DataFrame, contract: Contract = LISTINGS) -> DataFrame:
    recs = strict_records(objects, lines, contract)
    return recs.select("object_id", "line_no", first_failure(strict_rules(contract)).alias(REASON))


def field_count_rejects(objects: DataFrame, lines: DataFrame, contract: Contract = LISTINGS) -> DataFrame:
    recs = data_lines(objects, lines, contract).filter(F.col("header_ok"))
    return (recs.filter(F.col("n_fields") != contract.width)
            .select("object_id", "line_no", F.col("n_fields").cast("int").alias("n_fields"),
                    F.lit(contract.reason("incomplete")).alias(REASON)))


def schema_mismatch_rejects(objects: DataFrame, lines: DataFrame, contract: Contract = LISTINGS) -> DataFrame:
    files = strict_files(objects, lines, contract).filter(~F.col("header_ok"))
    recs = (parsed_lines(lines).join(files.select("object_id", "header_line"), "object_id")
            .filter((F.col("line_no") != F.col("header_line")) & ~F.col("is_blank"))
            .groupBy("object_id").agg(F.count(F.lit(1)).alias("rejected_rows")))
    return (files.join(recs, "object_id", "left")
            .select("object_id", F.coalesce("rejected_rows", F.lit(0)).cast("long").alias("rejected_rows"),
                    F.array_join("missing", "|").alias("missing"), F.array_join("extra", "|").alias("extra")))


def strict_cleaned_columns(contract: Contract, run_ts) -> list[Column]:
    def col(h: str) -> Column:
        return F.col(contract.column(h))

    name_out, address_out = cross_fill(col(contract.name_header), col(contract.address_header))
    lat, lon = split_lat_lon(col(contract.location_header), contract.lat_default, contract.lon_default)
    gx, gy = contract.grid_headers
    dx, dy = contract.grid_defaults
    stem = file_stem(F.col("object_key"), contract.suffix)
    return [
        name_out.alias(contract.name_header),
        address_out.alias(contract.address_header),
        fill_constant(title_case(col(contract.type_header)), contract.type_default).alias(contract.type_header),
        *[digits_to_int(col(h), contract.limit_default).alias(h) for h, _ in contract.digit_checks],
        date_or_default(F.col(EXPIRY), contract.date_default).alias(contract.date_header),
        lat.alias("Loc_Latitude"), lon.alias("Loc_Longitude"),
        truncate_to_int(col(gx), dx).alias("GIS_Easting"),
        truncate_to_int(col(gy), dy).alias("GIS_Northing"),
        stamped_lineage(stem, run_ts).alias("Data_Lineage_ID"),
    ]


def strict_etl_run(objects: DataFrame, lines: DataFrame, out_root: str, run_ts,
                   contract: Contract = LISTINGS, table_names: tuple[str, str] | None = None) -> DataFrame:
    """Run the strict profile: per-file outputs, catalog registration, run status.

    Returns one row per file with accepted rows and a count per strict reason.
    """
    root = out_root.rstrip("/")
    recs = strict_records(objects, lines, contract)
    tagged = saved(recs.withColumn(REASON, first_failure(strict_rules(contract)))
                   .withColumn("source", file_stem(F.col("object_key"), contract.suffix)), "strict_records")
    r = F.col(REASON)
    counts = saved(tagged.groupBy(*STRICT_KEYS).agg(
        F.count_if(r.isNull()).alias("accepted_rows"),
        F.count_if(r.isNotNull()).alias("rejected_rows"),
        F.count_if(r == contract.reason("duplicate")).alias("duplicate_rows"),
        F.count_if(r == contract.reason("schema_mismatch")).alias("schema_mismatch_rows"),
        F.count_if(r == contract.reason("incomplete")).alias("incomplete_rows"),
        F.count_if(r == contract.reason("missing_mandatory")).alias("missing_mandatory_rows"),
        F.count_if(r == contract.strict_digit_reason).alias("invalid_limit_rows"),
        F.count_if(r == contract.reason("invalid_date")).alias("invalid_date_rows")), "file_counts")
    rows = either_set(gathered(tagged, counts, root, STRICT_KEYS), strict_cleaned_columns(contract, run_ts), contract, (TARGET, "_end"))
    write_gathered(rows, root, STRICT_KEYS)

    summary = save_summary(counts.drop("bucket", "batch_folder", "source", "rejected_rows"), f"{root}/files")
    status = summary.agg(F.when(F.sum("accepted_rows") > 0, F.lit("Pass")).otherwise(F.lit("Fail")).alias("status"),
                         F.sum("accepted_rows").alias("accepted_rows"),
                         (F.sum("duplicate_rows") + F.sum("schema_mismatch_rows") + F.sum("incomplete_rows")
                          + F.sum("missing_mandatory_rows") + F.sum("invalid_limit_rows")
                          + F.sum("invalid_date_rows")).alias("rejected_rows"))
    status.write.mode("overwrite").parquet(f"{root}/run-status")
    if table_names:
        register_output_tables(tagged.sparkSession, root, rows.schema["accepted"].dataType, rows.schema["rejected"].dataType, table_names, STRICT_KEYS)
    return summary
