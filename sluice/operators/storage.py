"""Reports over the storage listing and the gate's per-file audit.

All are grouped aggregations over object-level tables (one row per stored
object version), which are small next to the content they describe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.functions.dates import date_folder
from sluice.operators.gate import FAIL
from sluice.sources.objects import input_objects, is_folder_marker


def replaced_objects(objects: DataFrame) -> DataFrame:
    """Keys stored more than once, with their versions, distinct contents and latest version."""
    order = F.struct("uploaded_at", "object_id")
    return (objects.filter(~is_folder_marker(F.col("object_key")))
            .groupBy("bucket", "object_key")
            .agg(F.count(F.lit(1)).alias("n_versions"),
                 F.count_distinct("etag").alias("n_etags"),
                 F.min("uploaded_at").alias("first_uploaded_at"),
                 F.max("uploaded_at").alias("last_uploaded_at"),
                 F.max_by("object_id", order).alias("latest_object_id"))
            .filter(F.col("n_versions") >= 2))


def late_arrivals(runs: DataFrame, objects: DataFrame) -> DataFrame:
    """Input files no gate run could see: after their folder's last run, or in a folder no run reads."""
    named = F.col("bucket").isNotNull() & (F.col("bucket") != "")
    last_runs = (runs.filter(named)
                 .groupBy("bucket", date_folder(F.col("triggered_at")).alias("batch_folder"))
                 .agg(F.max("triggered_at").alias("last_run_at")))
    kind = (F.when(F.col("last_run_at").isNull(), F.lit("no_run"))
            .when(F.col("uploaded_at") > F.col("last_run_at"), F.lit("after_last_run")))
    return (input_objects(objects).join(last_runs, ["bucket", "batch_folder"], "left")
            .withColumn("kind", kind)
            .filter(F.col("kind").isNotNull())
            .select("object_id", "bucket", "object_key", "batch_folder", "uploaded_at", "last_run_at", "kind"))


def notice_lag_report(objects: DataFrame) -> DataFrame:
    """Per batch folder: objects, missing notices, notices over an hour late, and the worst lag."""
    lag = F.timestamp_diff("MICROSECOND", F.col("uploaded_at"), F.col("noticed_at"))
    return (input_objects(objects)
            .groupBy("bucket", "batch_folder")
            .agg(F.count(F.lit(1)).alias("n_objects"),
                 F.count_if(F.col("noticed_at").isNull()).alias("no_notice"),
                 F.count_if(lag > 3600 * 1000000).alias("late_notices"),
                 F.floor(F.max(lag) / 1000000).cast("long").alias("max_lag_seconds")))


def file_name_collisions(objects: DataFrame) -> DataFrame:
    """Batch folders where different input keys share a base name."""
    return (input_objects(objects)
            .groupBy("bucket", "batch_folder", "file_name")
            .agg(F.count_distinct("object_key").alias("n_keys"),
                 F.array_join(F.array_sort(F.collect_set("object_key")), ",").alias("keys"))
            .filter(F.col("n_keys") >= 2))


def gate_failure_reasons_by_day(audit: DataFrame) -> DataFrame:
    return (audit.filter(F.col("status") == FAIL)
            .groupBy("batch_folder", "reason")
            .agg(F.count(F.lit(1)).alias("n_files")))


def check_batch_schema(audit: DataFrame, suffix: str = ".csv") -> DataFrame:
    """Per batch of CSV input files with content: which files do not carry the contract's columns."""
    files = audit.filter(F.col("object_key").endswith(suffix) & (F.col("n_records") > 0))
    bad = ~F.coalesce(F.col("header_ok"), F.lit(False))
    return (files.groupBy("bucket", "batch_folder")
            .agg(F.count(F.lit(1)).alias("n_files"),
                 F.array_join(F.array_sort(F.collect_list(F.when(bad, F.col("file_name")))), ",").alias("bad_files"))
            .select("bucket", "batch_folder", "n_files", (F.col("bad_files") == "").alias("ok"), "bad_files"))
