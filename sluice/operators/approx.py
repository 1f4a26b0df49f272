"""Approximate profiles for very large intakes.

Distinct counts use HyperLogLog++ (``approx_count_distinct``), quantiles the
Greenwald-Khanna summary behind ``percentile_approx``; both keep a fixed-size
buffer per group and merge map-side, so no raw values are shuffled.

Heavy hitters come from a frequent-items sketch (``approx_top_k``), which also
has a fixed size and merges map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.contract import Contract
from sluice.functions.numbers import digits_to_int
from sluice.functions.text import clean_name
from sluice.operators.reports import with_batch
from sluice.operators.rules import REASON, tag_reject_reasons
from sluice.presets import LISTINGS


def approx_column_profile(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per column: exact rows and NULLs, approximate distinct non-NULL values (one aggregation)."""
    cols = records.columns
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(cols):
        aggs += [F.count(F.col(c)).alias(f"_nn{i}"), F.approx_count_distinct(F.col(c), rsd).alias(f"_d{i}")]
    one = records.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column_name"), F.col("_rows").alias("rows"),
                     (F.col("_rows") - F.col(f"_nn{i}")).alias("nulls"),
                     F.col(f"_d{i}").cast("double").alias("est_distinct")) for i, c in enumerate(cols)]
    return one.select(F.explode(F.array(*rows)).alias("p")).select("p.*")


def approx_distinct_addresses(records: DataFrame, contract: Contract = LISTINGS, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct cleaned addresses of accepted rows per batch."""
    name = clean_name(F.col(contract.column(contract.name_header)))
    address = F.coalesce(F.col(contract.column(contract.address_header)), name)
    return (with_batch(tag_reject_reasons(records, contract)).filter(F.col(REASON).isNull())
            .groupBy("bucket", "batch_folder")
            .agg(F.approx_count_distinct(address, rsd).cast("double").alias("est_distinct")))


def approx_limit_quantiles(records: DataFrame, contract: Contract = LISTINGS, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of cleaned limits per listing type."""
    (bedroom, _), (guest, _) = contract.digit_checks
    type_out = F.coalesce(F.col(contract.column(contract.type_header)), F.lit(contract.type_default))
    g = digits_to_int(F.col(contract.column(guest)), contract.limit_default)
    b = digits_to_int(F.col(contract.column(bedroom)), contract.limit_default)
    q = F.array(F.lit(0.5), F.lit(0.9))
    out = (tag_reject_reasons(records, contract).filter(F.col(REASON).isNull())
           .groupBy(type_out.alias("type_out"))
           .agg(F.count(F.lit(1)).alias("n_rows"),
                F.percentile_approx(g, q, accuracy).alias("g"),
                F.percentile_approx(b, q, accuracy).alias("b")))
    return out.select("type_out", "n_rows",
                      F.get("g", 0).cast("int").alias("guest_p50"), F.get("g", 1).cast("int").alias("guest_p90"),
                      F.get("b", 0).cast("int").alias("bedroom_p50"), F.get("b", 1).cast("int").alias("bedroom_p90"))


def approx_top_names(records: DataFrame, contract: Contract = LISTINGS, share: float = 0.01, tracked: int = 10_000) -> DataFrame:
    """Cleaned operator names holding at least ``share`` of all named rows, in one pass.

    A frequent-items sketch of ``tracked`` counters is off by at most 3.5 / ``tracked`` of all rows.
    """
    name = clean_name(F.col(contract.column(contract.name_header)))
    names = records.select(name.alias("name")).filter(F.col("name").isNotNull() & (F.col("name") != ""))
    cutoff = share - 3.5 / tracked
    top = names.agg(F.count("name").alias("total"), F.expr(f"approx_top_k(name, {int(1 / cutoff) + 1}, {tracked})").alias("top"))
    found = top.select("total", F.explode("top").alias("top")).filter(F.col("top.count") >= cutoff * F.col("total"))
    return found.select(F.col("top.item").alias("name"), F.col("top.count").cast("double").alias("est_rows"),
                        (F.col("top.count") / F.col("total")).alias("share"))
