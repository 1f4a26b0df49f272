"""Quality reports over tagged listing records.

Records carry their source file as ``s3://<bucket>/validated-files/pass/
<ddMMyyyy>/<name>``; the bucket and batch folder come from that path. All
reports are grouped aggregations that combine map-side before the shuffle,
so a hot file, batch or operator name never concentrates raw rows in a task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.contract import Contract
from sluice.functions.dates import folder_date
from sluice.functions.dates import parse_dates
from sluice.functions.numbers import decimal_or_null, truncated_or_null
from sluice.functions.text import clean_name, is_blank
from sluice.operators.cleaning import EXPIRY, with_expiry
from sluice.operators.rules import REASON, tag_reject_reasons
from sluice.presets import LISTINGS, PASS_PREFIX

_SOURCE = "^s3://([^/]+)/" + PASS_PREFIX.replace("/", "\\/") + "([^/]+)/"


def bucket_of(source: Column) -> Column:
    return F.nullif(F.regexp_extract(source, _SOURCE, 1), F.lit(""))


def batch_folder_of(source: Column) -> Column:
    return F.nullif(F.regexp_extract(source, _SOURCE, 2), F.lit(""))


def with_batch(records: DataFrame) -> DataFrame:
    src = F.col("source_file")
    return records.withColumn("bucket", bucket_of(src)).withColumn("batch_folder", batch_folder_of(src))


def _accepted() -> Column:
    return F.col(REASON).isNull()


def split_counts(records: DataFrame, contract: Contract = LISTINGS) -> DataFrame:
    return (tag_reject_reasons(records, contract).groupBy("source_file")
            .agg(F.count(F.lit(1)).alias("total_rows"),
                 F.count_if(_accepted()).alias("accepted_rows"),
                 F.count_if(~_accepted()).alias("rejected_rows")))


def reject_reason_counts(records: DataFrame, contract: Contract = LISTINGS) -> DataFrame:
    return (with_batch(tag_reject_reasons(records, contract)).filter(~_accepted())
            .groupBy("bucket", "batch_folder", REASON).agg(F.count(F.lit(1)).alias("rows")))


def batch_counts(records: DataFrame, contract: Contract = LISTINGS) -> DataFrame:
    """Per batch: files, rows, accepted and rejected."""
    return (with_batch(tag_reject_reasons(records, contract))
            .groupBy("bucket", "batch_folder")
            .agg(F.count_distinct("source_file").alias("n_files"),
                 F.count(F.lit(1)).alias("total_rows"),
                 F.count_if(_accepted()).alias("accepted_rows"),
                 F.count_if(~_accepted()).alias("rejected_rows")))


def run_summary(records: DataFrame, contract: Contract = LISTINGS) -> DataFrame:
    """Design-note run status per batch: Pass when any row was accepted."""
    counts = (with_batch(tag_reject_reasons(records, contract))
              .groupBy("bucket", "batch_folder")
              .agg(F.count_if(_accepted()).alias("accepted_rows"),
                   F.count_if(~_accepted()).alias("rejected_rows")))
    status = F.when(F.col("accepted_rows") > 0, F.lit("Pass")).otherwise(F.lit("Fail"))
    return counts.select("bucket", "batch_folder", status.alias("status"), "accepted_rows", "rejected_rows")


def daily_quality_report(records: DataFrame, contract: Contract = LISTINGS) -> DataFrame:
    c = batch_counts(records, contract)
    return c.select("bucket", folder_date(F.col("batch_folder")).alias("batch_date"), "n_files", "total_rows",
                    "accepted_rows", "rejected_rows",
                    (F.col("rejected_rows") / F.col("total_rows")).cast("double").alias("reject_rate"))


def file_quality_scores(records: DataFrame, contract: Contract = LISTINGS) -> DataFrame:
    """Per source file, how often cleaning of accepted rows fell back to a default."""
    acc = _accepted()

    def col(header: str) -> Column:
        return F.col(contract.column(header))

    parts = F.split(F.regexp_replace(col(contract.location_header), "[()]", ""), ",")
    no_location = decimal_or_null(F.get(parts, 0)).isNull() & decimal_or_null(F.get(parts, 1)).isNull()
    gx, gy = contract.grid_headers
    grid_default = truncated_or_null(col(gx)).isNull() | truncated_or_null(col(gy)).isNull()
    tagged = with_expiry(tag_reject_reasons(records, contract), contract)
    return tagged.groupBy("source_file").agg(
        F.count_if(acc).alias("accepted_rows"),
        F.count_if(acc & F.col(EXPIRY)["format_no"].isNull()).alias("default_date"),
        F.count_if(acc & no_location).alias("default_location"),
        F.count_if(acc & grid_default).alias("default_grid"),
        F.count_if(acc & col(contract.type_header).isNull()).alias("default_type"),
        F.count_if(acc & col(contract.address_header).isNull()).alias("address_from_name"))


def date_format_mix(records: DataFrame, contract: Contract = LISTINGS) -> DataFrame:
    fmt = F.coalesce(F.col(EXPIRY)["format_no"], F.lit(0)).cast("int")
    return (with_expiry(tag_reject_reasons(records, contract).filter(_accepted()), contract)
            .groupBy("source_file", fmt.alias("format_no")).agg(F.count(F.lit(1)).alias("rows")))


def ambiguous_date_values(records: DataFrame, contract: Contract = LISTINGS) -> DataFrame:
    """Date texts read day-first although the month-first reading is also a real, different date.

    Rows are kept by exploding a one-element (or empty) array rather than by
    a filter, so the optimizer cannot push the condition below the date
    parsing and re-run the parse inside the filter.
    """
    raw = F.col(contract.column(contract.date_header))
    per_raw = records.groupBy(raw.alias("raw")).agg(F.count(F.lit(1)).alias("rows"))
    parsed = parse_dates(per_raw, "raw", "parsed", contract.date_formats)
    lead = F.regexp_extract_all(F.col("raw"), F.lit("[0-9]+"), 0)
    parts = parsed.select("raw", "rows", F.col("parsed.value").alias("value"),
                          F.col("parsed.format_no").alias("format_no"),
                          F.get(lead, 0).try_cast("int").alias("a"), F.get(lead, 1).try_cast("int").alias("b"))
    leap = "((year(value) % 4 = 0 AND year(value) % 100 <> 0) OR year(value) % 400 = 0)"
    dim = f"CASE WHEN a = 2 THEN CASE WHEN {leap} THEN 29 ELSE 28 END WHEN a IN (4, 6, 9, 11) THEN 30 ELSE 31 END"
    alt = f"CASE WHEN format_no IN (3, 4) AND a BETWEEN 1 AND 12 AND b BETWEEN 1 AND {dim} THEN make_date(year(value), a, b) END"
    with_alt = parts.select("raw", "rows", "value", F.expr(alt).alias("alt_value"))
    keep = F.when(F.col("alt_value").isNotNull() & (F.col("alt_value") != F.col("value")),
                  F.array(F.struct("raw", "value", "alt_value", "rows")))
    return with_alt.select(F.explode(keep).alias("r")).select("r.*")


def date_order_inference(records: DataFrame, contract: Contract = LISTINGS) -> DataFrame:
    """Per file, votes for day-first or month-first from dates only one reading allows."""
    text = F.trim(F.col(contract.column(contract.date_header)))
    lead = "^([0-9]{1,2})([/-])([0-9]{1,2})\\2[0-9]{4}"
    matched = F.coalesce(F.regexp_like(text, F.lit(lead)), F.lit(False))
    a = F.regexp_extract(text, lead, 1).try_cast("int")
    b = F.regexp_extract(text, lead, 3).try_cast("int")
    votes = records.groupBy("source_file").agg(
        F.count_if(matched & (a > 12) & (b <= 12)).alias("day_votes"),
        F.count_if(matched & (b > 12) & (a <= 12)).alias("month_votes"))
    order = (F.when(F.col("day_votes") > F.col("month_votes"), F.lit("day_first"))
             .when(F.col("month_votes") > F.col("day_votes"), F.lit("month_first"))
             .otherwise(F.lit("unknown")))
    return votes.withColumn("order", order)


def column_profile(records: DataFrame) -> DataFrame:
    """Per raw column: rows, NULLs, blanks, exact distinct values and longest value.

    Values are first reduced to one row per (column, distinct value) with a
    count, which combines map-side; the per-column figures come from that.
    """
    cols = records.columns
    long = records.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols
    ])).alias("kv")).select("kv.*")
    per_value = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    nn = F.col("value").isNotNull()
    return per_value.groupBy("column_name").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(~nn, F.col("n")).otherwise(0)).alias("nulls"),
        F.sum(F.when(nn & is_blank(F.col("value")), F.col("n")).otherwise(0)).alias("blanks"),
        F.count("value").alias("distinct_values"),
        F.max(F.char_length("value")).cast("int").alias("max_chars"))


def top_operators(records: DataFrame, contract: Contract = LISTINGS, k: int = 20) -> DataFrame:
    """The k cleaned names with the most accepted rows (ties by name)."""
    name = clean_name(F.col(contract.column(contract.name_header)))
    counts = (tag_reject_reasons(records, contract).filter(_accepted())
              .select(name.alias("name")).filter(F.col("name").isNotNull() & (F.col("name") != ""))
              .groupBy("name").agg(F.count(F.lit(1)).alias("rows")))
    top = counts.orderBy(F.col("rows").desc(), F.col("name").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("rows").desc(), F.col("name").asc()))
    return top.select(rank.cast("int").alias("rank"), "name", "rows")


def daily_volume_trend(records: DataFrame) -> DataFrame:
    """Rows per bucket and batch day with the trailing seven-calendar-day average."""
    daily = (with_batch(records)
             .groupBy("bucket", folder_date(F.col("batch_folder")).alias("batch_date"))
             .agg(F.count(F.lit(1)).alias("rows")))
    day = F.unix_date(F.col("batch_date"))
    w = Window.partitionBy("bucket").orderBy(day).rangeBetween(-6, 0)
    avg = (F.sum("rows").over(w) / F.lit(7.0))
    return (daily.withColumn("avg_7d", avg.cast("double"))
            .withColumn("ratio", (F.col("rows") / F.col("avg_7d")).cast("double")))


def blank_key_accepts(records: DataFrame, contract: Contract = LISTINGS) -> DataFrame:
    """Accepted rows whose name and address hold nothing but whitespace."""
    name = F.col(contract.column(contract.name_header))
    address = F.col(contract.column(contract.address_header))
    cond = _accepted() & is_blank(name) & is_blank(address) & ~(name.isNull() & address.isNull())
    return (tag_reject_reasons(records, contract).filter(cond)
            .select("source_file", name.alias("Name"), address.alias("Address")))
