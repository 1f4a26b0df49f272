"""The file gate: pass or fail each landed input file, then each batch.

Checks run in this order and the first failure is the file's reason:
extension, UTF-8 encoding, at least two records, header names, and at least
one usable data record (one that reaches both mandatory columns and has a
non-blank value in one of them).

Scale design. Lines are never shuffled for the gate. Each line is reduced to
a small shape: its field count capped at the contract width and a bit mask
of which of the first ``width`` fields are non-blank. Lines are grouped by
``(object_id, shape)`` with map-side combining, so even a file holding a
third of all lines collapses to at most ``(width + 1) * 2**width`` rows
before any exchange. The usable-record count is then read off the shapes
once the header's column positions are known. Only that per-file summary
(one row per file) is joined to the object listing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.contract import Contract
from sluice.functions.csvtext import csv_cells, decode_line
from sluice.functions.dates import date_folder
from sluice.functions.paths import storage_url
from sluice.functions.text import WHITESPACE_CLASS, empty_to_null
from sluice.operators.headers import (extra_names, header_matches, missing_names, normalized_names,
                                      position, repeated_names)
from sluice.presets import FAIL_PREFIX, INPUT_PREFIX, LISTINGS, PASS_PREFIX
from sluice.sources.lines import parsed_lines
from sluice.sources.objects import input_objects

PASS, FAIL = "Pass", "Fail"


def _shape(cells: str, width: int) -> tuple[Column, Column]:
    """(field count capped at width, bit mask of non-blank leading fields) of an array column."""
    blank = f"r'^{WHITESPACE_CLASS}*\\z'"
    bits = " + ".join(f"CASE WHEN size({cells}) > {i} AND NOT regexp_like(get({cells}, {i}), {blank}) "
                      f"THEN {1 << i} ELSE 0 END" for i in range(width))
    return F.expr(f"least(size({cells}), {width})"), F.expr(bits)


def _usable(ncap: Column, mask: Column, first: Column, second: Column) -> Column:
    """A record reaches both positions and one of the two fields is non-blank."""
    reach = ncap > F.greatest(first, second)
    def bit(pos: Column) -> Column:
        return mask.bitwiseAND(F.pow(F.lit(2), pos).cast("int")) != 0
    return reach & (bit(first) | bit(second))


def object_summary(lines: DataFrame, contract: Contract = LISTINGS) -> DataFrame:
    """One row per object with lines: record count, first undecodable line, header analysis
    and the count of usable data records."""
    decoded = lines.select("object_id", "line_no", decode_line(F.col("raw")).alias("text"))
    parsed = decoded.select("*", csv_cells(F.col("text")).alias("cells"))
    ncap, mask = _shape("cells", contract.width)
    text = F.col("text")
    shaped = parsed.select("object_id", "line_no", "text",
                           F.when(text.isNotNull(), ncap).alias("ncap"),
                           F.when(text.isNotNull(), mask).alias("mask"))
    per_shape = shaped.groupBy("object_id", "ncap", "mask").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.when(F.col("text").isNull(), F.col("line_no"))).alias("bad"),
        F.min("line_no").alias("first_line"),
        F.min_by("text", "line_no").alias("first_text"),
    )
    per_object = per_shape.groupBy("object_id").agg(
        F.sum("n").alias("n_records"),
        F.min("bad").cast("int").alias("first_bad_line"),
        F.min("first_line").cast("int").alias("header_line"),
        F.min_by("first_text", "first_line").alias("header_text"),
        F.collect_list(F.struct("ncap", "mask", "n")).alias("shapes"),
    )
    header_cells = F.col("header_cells")
    names = F.when(F.col("header_text").isNotNull(), normalized_names(header_cells))
    first = position(F.col("names"), contract.any_of[0])
    second = position(F.col("names"), contract.any_of[1])
    h_ncap, h_mask = _shape("header_cells", contract.width)
    usable_shapes = F.filter("shapes", lambda s: _usable(s["ncap"], s["mask"], first, second))
    total = F.aggregate(usable_shapes, F.lit(0).cast("long"), lambda acc, s: acc + s["n"])
    header_self = F.when(_usable(h_ncap, h_mask, first, second), 1).otherwise(0)
    return (per_object
            .withColumn("header_cells", csv_cells(F.col("header_text")))
            .withColumn("names", names)
            .withColumn("header_ok", header_matches(F.col("names"), contract))
            .withColumn("missing", missing_names(F.col("names"), contract))
            .withColumn("extra", extra_names(F.col("names"), contract))
            .withColumn("repeated", repeated_names(F.col("names")))
            .withColumn("usable_rows", F.when(F.col("header_ok"), total - header_self))
            .drop("shapes", "header_cells"))


def audit_objects(objects: DataFrame, summary: DataFrame, contract: Contract = LISTINGS) -> DataFrame:
    """Every input object version with its status, first failing reason and destination,
    keeping the summary columns for later stages."""
    key = F.col("object_key")
    n_records = F.coalesce(F.col("n_records"), F.lit(0))
    reason = (F.when(~key.endswith(contract.suffix), F.lit(contract.reason("bad_format")))
              .when(F.col("first_bad_line").isNotNull(), F.lit(contract.reason("bad_encoding")))
              .when(n_records < 2, F.lit(contract.reason("too_few_records")))
              .when(~F.coalesce(F.col("header_ok"), F.lit(False)), F.lit(contract.reason("header_mismatch")))
              .when(F.coalesce(F.col("usable_rows"), F.lit(0)) == 0, F.lit(contract.reason("missing_mandatory"))))
    status = F.when(F.col("reason").isNull(), F.lit(PASS)).otherwise(F.lit(FAIL))
    prefix = F.when(F.col("status") == PASS, F.lit(PASS_PREFIX)).otherwise(F.lit(FAIL_PREFIX))
    return (input_objects(objects)
            .join(summary, "object_id", "left")
            .withColumn("n_records", n_records)
            .withColumn("reason", reason)
            .withColumn("status", status)
            .withColumn("destination", F.concat(prefix, F.col("batch_folder"), F.lit("/"), F.col("file_name"))))


AUDIT_COLUMNS = ["object_id", "bucket", "object_key", "batch_folder", "file_name", "status", "reason", "destination"]


def file_audit(objects: DataFrame, lines: DataFrame, contract: Contract = LISTINGS) -> DataFrame:
    """Pass/Fail, first failing reason and routing destination of every input object version."""
    return audit_objects(objects, object_summary(lines, contract), contract).select(*AUDIT_COLUMNS)


# ---- single checks -------------------------------------------------------

def check_extension(objects: DataFrame, contract: Contract = LISTINGS) -> DataFrame:
    ok = F.col("object_key").endswith(contract.suffix)
    return input_objects(objects).select(
        "object_id", "object_key", ok.alias("ok"),
        F.when(~ok, F.lit(contract.reason("bad_format"))).alias("reason"))


def check_encoding(summary: DataFrame, contract: Contract = LISTINGS) -> DataFrame:
    ok = F.col("first_bad_line").isNull()
    return summary.select("object_id", ok.alias("ok"), "first_bad_line",
                          F.when(~ok, F.lit(contract.reason("bad_encoding"))).alias("reason"))


def check_min_records(objects: DataFrame, summary: DataFrame, contract: Contract = LISTINGS) -> DataFrame:
    n = F.coalesce(F.col("n_records"), F.lit(0)).cast("long")
    return (input_objects(objects).join(summary.select("object_id", "n_records"), "object_id", "left")
            .select("object_id", n.alias("n_records"), (n >= 2).alias("ok"),
                    F.when(n < 2, F.lit(contract.reason("too_few_records"))).alias("reason")))


def check_header(summary: DataFrame, contract: Contract = LISTINGS) -> DataFrame:
    ok = F.col("header_ok")
    return summary.filter(F.col("header_text").isNotNull()).select(
        "object_id",
        F.array_join("missing", "|").alias("missing"),
        F.array_join("extra", "|").alias("extra"),
        F.array_join("repeated", "|").alias("repeated"),
        ok.alias("ok"),
        F.when(~ok, F.lit(contract.reason("header_mismatch"))).alias("reason"))


def check_usable_rows(summary: DataFrame, contract: Contract = LISTINGS) -> DataFrame:
    ok = F.col("usable_rows") > 0
    return (summary.filter(F.col("first_bad_line").isNull() & F.col("header_ok"))
            .select("object_id", F.col("usable_rows").cast("long").alias("usable_rows"), ok.alias("ok"),
                    F.when(~ok, F.lit(contract.reason("missing_mandatory"))).alias("reason")))


def normalize_file_headers(summary: DataFrame) -> DataFrame:
    return (summary.filter(F.col("header_text").isNotNull())
            .select("object_id", F.col("names").alias("headers"), F.col("header_ok").alias("matches")))


def header_variants(lines: DataFrame, contract: Contract = LISTINGS) -> DataFrame:
    """Distinct header lines with how many files use them and how they normalise.

    A file's header is taken to be its first line that is text, so files with broken bytes before it count, too.
    """
    text = decode_line(F.col("raw"))
    headers = lines.groupBy("object_id").agg(F.min_by(text, F.when(text.isNotNull(), F.col("line_no"))).alias("header_text"))
    variants = headers.filter("header_text is not null").groupBy("header_text").agg(F.count("*").alias("n_objects"))
    names = variants.withColumn("names", normalized_names(csv_cells(F.col("header_text"))))
    return names.select("header_text", "n_objects", F.array_join("names", "|").alias("normalized"), header_matches(F.col("names"), contract).alias("matches"))


# ---- batch level ---------------------------------------------------------

def _passed_names(status: Column) -> Column:
    """Passing file names joined with ',' in ascending key order."""
    entries = F.collect_list(F.when(status == PASS, F.struct("object_key", "file_name")))
    return F.array_join(F.transform(F.array_sort(entries), lambda e: e["file_name"]), ",")


def batch_verdict(runs: DataFrame, audit: DataFrame, contract: Contract = LISTINGS) -> DataFrame:
    """Per (bucket, batch folder): how many files, how many passed, and the verdict.

    Batches are those a gate run reads plus those holding input files; the
    latest version of each key counts.
    """
    order = F.struct("uploaded_at", "object_id")
    latest = (audit.groupBy("bucket", "object_key")
              .agg(F.max_by(F.struct("batch_folder", "file_name", "status"), order).alias("v"))
              .select("bucket", "object_key", "v.*"))
    named = F.col("bucket").isNotNull() & (F.col("bucket") != "")
    run_batches = runs.filter(named).select("bucket", date_folder(F.col("triggered_at")).alias("batch_folder"))
    batches = run_batches.union(latest.select("bucket", "batch_folder")).distinct()
    per_batch = latest.groupBy("bucket", "batch_folder").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.count_if(F.col("status") == PASS).alias("n_passed"),
        _passed_names(F.col("status")).alias("passed"))
    n_files = F.coalesce(F.col("n_files"), F.lit(0)).cast("long")
    n_passed = F.coalesce(F.col("n_passed"), F.lit(0)).cast("long")
    reason = (F.when(n_files == 0, F.lit(contract.reason("no_input")))
              .when(n_passed == 0, F.lit(contract.reason("none_passed"))))
    return (batches.join(per_batch, ["bucket", "batch_folder"], "left")
            .select("bucket", "batch_folder", n_files.alias("n_files"), n_passed.alias("n_passed"),
                    F.when(reason.isNull(), F.lit(PASS)).otherwise(F.lit(FAIL)).alias("status"),
                    reason.alias("reason"),
                    F.coalesce(F.col("passed"), F.lit("")).alias("passed")))


def gate_runs_seen(runs: DataFrame, audit: DataFrame) -> DataFrame:
    """Per gate run, the files it sees: same bucket, its day's input folder, uploaded by the
    trigger time, latest such version per key. One row per (run, key) with the file's audit."""
    r = runs.select("run_id", "bucket", "triggered_at",
                    date_folder(F.col("triggered_at")).alias("batch_folder"))
    seen = (r.join(audit, ["bucket", "batch_folder"])
            .filter(F.col("object_key").startswith(F.concat(F.lit(INPUT_PREFIX), F.col("batch_folder"), F.lit("/")))
                    & (F.col("uploaded_at") <= F.col("triggered_at"))))
    order = F.struct("uploaded_at", "object_id")
    keep = F.struct("object_id", "batch_folder", "file_name", "status", "reason", "destination", "header_line")
    return (seen.groupBy("run_id", "bucket", "object_key")
            .agg(F.max_by(keep, order).alias("v"))
            .select("run_id", "bucket", "object_key", "v.*"))


def gate_run(runs: DataFrame, seen: DataFrame, contract: Contract = LISTINGS) -> DataFrame:
    """The batch verdict each gate trigger returns."""
    per_run = seen.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_seen"),
        F.count_if(F.col("status") == PASS).alias("n_passed"),
        _passed_names(F.col("status")).alias("files"))
    named = F.col("bucket").isNotNull() & (F.col("bucket") != "")
    n_seen = F.coalesce(F.col("n_seen"), F.lit(0)).cast("long")
    n_passed = F.coalesce(F.col("n_passed"), F.lit(0)).cast("long")
    reason = (F.when(~named, F.lit(contract.reason("no_bucket")))
              .when(n_seen == 0, F.lit(contract.reason("no_input")))
              .when(n_passed == 0, F.lit(contract.reason("none_passed"))))
    return (runs.join(per_run, "run_id", "left")
            .select("run_id", "bucket", date_folder(F.col("triggered_at")).alias("batch_folder"),
                    F.when(reason.isNull(), F.lit(PASS)).otherwise(F.lit(FAIL)).alias("status"),
                    reason.alias("reason"),
                    F.coalesce(F.col("files"), F.lit("")).alias("files"),
                    n_seen.alias("n_seen"), n_passed.alias("n_passed")))


# ---- rows of passing files ----------------------------------------------

def admit_passed_rows(lines: DataFrame, audit: DataFrame) -> DataFrame:
    """Data lines (header excluded, blanks kept) of files whose audit status is Pass."""
    passing = audit.filter(F.col("status") == PASS).select("object_id", "header_line")
    return (lines.join(passing, "object_id")
            .filter(F.col("line_no") != F.col("header_line"))
            .select("object_id", "line_no", decode_line(F.col("raw")).alias("text")))


def bind_columns_by_name(lines: DataFrame, audit: DataFrame, contract: Contract = LISTINGS,
                         only_passing: bool = True) -> DataFrame:
    """Data records of (passing) files with each contract column taken by name from the file's
    own header. Blank lines are dropped; an empty field is NULL; short records give NULLs."""
    files = audit.filter(F.col("status") == PASS) if only_passing else audit
    positions = [position(F.col("names"), h).alias(f"_p{i}") for i, h in enumerate(contract.headers)]
    files = files.select("object_id", "bucket", "object_key", "batch_folder", "header_line", *positions)
    bound = [empty_to_null(F.get(F.col("cells"), F.col(f"_p{i}"))).alias(c)
             for i, c in enumerate(contract.record_columns)]
    return (parsed_lines(lines).join(files, "object_id")
            .filter((F.col("line_no") != F.col("header_line")) & ~F.col("is_blank"))
            .select("object_id", "line_no", "bucket", "batch_folder",
                    storage_url(F.col("bucket"), F.col("object_key")).alias("source_file"), *bound))
