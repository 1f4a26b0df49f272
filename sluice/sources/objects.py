"""The storage listing: zones, batch folders, file names and versions.

Keys look like ``input/<ddMMyyyy>/<name>`` for landed files and
``validated-files/pass|fail/<ddMMyyyy>/<name>`` for routed ones. Folder
markers end in '/'. A key stored again is a second row (a new version).
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.functions.dates import folder_date
from sluice.functions.paths import base_name, key_segment
from sluice.presets import FAIL_PREFIX, INPUT_PREFIX, PASS_PREFIX


def is_folder_marker(key: Column) -> Column:
    return key.endswith("/")


def zone(key: Column) -> Column:
    return (F.when(key.startswith(INPUT_PREFIX), F.lit("input"))
            .when(key.startswith(PASS_PREFIX), F.lit("pass"))
            .when(key.startswith(FAIL_PREFIX), F.lit("fail"))
            .otherwise(F.lit("other")))


def zone_folder(key: Column) -> Column:
    """The segment right after the zone prefix (NULL outside the known zones)."""
    return (F.when(key.startswith(INPUT_PREFIX), key_segment(key, 1))
            .when(key.startswith(PASS_PREFIX) | key.startswith(FAIL_PREFIX), key_segment(key, 2)))


def list_landed_files(objects: DataFrame) -> DataFrame:
    """Every stored file (folder markers excluded) with zone, batch folder, base name and size."""
    key = F.col("object_key")
    return objects.filter(~is_folder_marker(key)).select(
        "object_id", "bucket", "object_key",
        zone(key).alias("zone"),
        zone_folder(key).alias("batch_folder"),
        base_name(key).alias("file_name"),
        "size_bytes",
    )


def input_objects(objects: DataFrame) -> DataFrame:
    """Object versions under ``input/`` that are files, with batch folder and file name."""
    key = F.col("object_key")
    return (objects
            .filter(key.startswith(INPUT_PREFIX) & ~is_folder_marker(key))
            .withColumn("batch_folder", key_segment(key, 1))
            .withColumn("file_name", base_name(key)))


def latest_versions(objects: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key: the version with the greatest (uploaded_at, object_id).

    A grouped ``max_by`` combines map-side, so a key stored very many times
    never gathers its versions in one task.
    """
    order = F.struct("uploaded_at", "object_id")
    latest = objects.groupBy(*keys).agg(F.max_by("object_id", order).alias("object_id"))
    return objects.join(latest, keys + ["object_id"], "left_semi")


def select_batch_objects(objects: DataFrame, from_date: date | str, to_date: date | str) -> DataFrame:
    """Input objects whose ``ddMMyyyy`` folder is a real date within [from_date, to_date]."""
    key = F.col("object_key")
    folder = F.regexp_extract(key, "^input/([^/]*)/", 1)
    batch_date = folder_date(folder)
    return (objects
            .filter(key.startswith(INPUT_PREFIX) & ~is_folder_marker(key))
            .withColumn("batch_date", batch_date)
            .filter(F.col("batch_date").between(F.lit(from_date).cast("date"), F.lit(to_date).cast("date")))
            .select("object_id", "bucket", "object_key", "batch_date"))
