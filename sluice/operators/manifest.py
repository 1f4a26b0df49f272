"""Manifest reconciliation: announced file names against files actually present.

Advisory by design: the ETL reads the whole validated folder whatever the
manifest says; only an empty folder is fatal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.functions.paths import base_name, parent_prefix


def present_files(requests: DataFrame, objects: DataFrame, suffix: str = ".csv") -> DataFrame:
    """(request_id, bucket, object_key, file_name): CSV files directly inside each request's
    validated folder; versions of one key count once."""
    files = (objects
             .select("bucket", "object_key", parent_prefix(F.col("object_key")).alias("folder"),
                     base_name(F.col("object_key")).alias("file_name"))
             .filter(F.col("file_name").endswith(suffix))
             .distinct())
    req = requests.select("request_id", "bucket",
                          F.concat("validated_prefix", "date_folder", F.lit("/")).alias("folder"))
    return req.join(files, ["bucket", "folder"]).select("request_id", "bucket", "object_key", "file_name")


def manifest_names(requests: DataFrame) -> DataFrame:
    """(request_id, file_name): names split on ',', trimmed of spaces, empties dropped, distinct."""
    return (requests
            .select("request_id", F.explode(F.split("files", ",")).alias("file_name"))
            .select("request_id", F.trim("file_name").alias("file_name"))
            .filter(F.col("file_name") != "")
            .distinct())


def reconcile_manifest(requests: DataFrame, present: DataFrame) -> DataFrame:
    """Per request: announced and present counts, and the sorted missing and extra names."""
    announced = manifest_names(requests).withColumn("in_manifest", F.lit(True))
    here = present.select("request_id", "file_name").distinct().withColumn("present", F.lit(True))
    both = announced.join(here, ["request_id", "file_name"], "full_outer")
    m = F.coalesce(F.col("in_manifest"), F.lit(False))
    p = F.coalesce(F.col("present"), F.lit(False))

    def names(cond):
        return F.array_join(F.array_sort(F.collect_list(F.when(cond, F.col("file_name")))), ",")

    per_request = both.groupBy("request_id").agg(
        F.count_if(m).alias("manifest_count"),
        F.count_if(p).alias("present_count"),
        names(m & ~p).alias("missing"),
        names(p & ~m).alias("extra"))
    cnt = [F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("manifest_count", "present_count")]
    return (requests.select("request_id").join(per_request, "request_id", "left")
            .select("request_id", *cnt,
                    F.coalesce(F.col("missing"), F.lit("")).alias("missing"),
                    F.coalesce(F.col("extra"), F.lit("")).alias("extra"))
            .withColumn("fatal", F.col("present_count") == 0))
