"""Batch outputs: headed CSV, one folder per batch, replaced per run.

Accepted and rejected rows are written as one partitioned dataset each,
``<root>/glue-job/output`` and ``<root>/glue-job/reject``, partitioned by ``bucket`` and
``batch_folder`` (``file_sinks`` adds folders for each input file). Dynamic partition
overwrite replaces exactly the batches a run writes and leaves the others.
A batch the run processed but whose set is empty has its folder replaced by
an empty one (``on_empty='replace'``, the default) or kept (``'skip'``).

Values are written unpadded and unchanged: leading and trailing spaces are
kept, quotes are doubled, an empty string is written as ``""`` and NULL as
an empty field. ``read_outputs`` reads a set back exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# On read, an unquoted empty field is NULL and a quoted one ('""') is ''.
# The reader marks NULLs with a sentinel that never appears in written text.
READ_OPTIONS = dict(WRITE_OPTIONS, multiLine="true", nullValue="\u0000", emptyValue="")

BATCH_KEYS = ("bucket", "batch_folder")
#: Where both sets lie under an output root.
ACCEPTED, REJECTED = "glue-job/output", "glue-job/reject"


def clustered(records: DataFrame, keys: tuple[str, ...] = BATCH_KEYS) -> DataFrame:
    """Records brought together by their output folder, before they are cleaned and written.

    So few tasks write each folder (few files), while adaptive execution still splits a folder
    that holds a large share of the rows. Cleaning comes after the exchange, where all
    tasks share it, however few splits the input has.
    """
    return records.hint("rebalance", *keys)


def write_replacing(df: DataFrame, path: str, keys: tuple[str, ...] = BATCH_KEYS) -> None:
    """Write ``df`` (from ``clustered`` records) partitioned by ``keys``, replacing only the partitions it holds rows for."""
    (df.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*keys)
     .options(**WRITE_OPTIONS)
     .csv(path))


def partition_dir(path: str, keys: tuple[str, ...], values: Sequence[str]) -> str:
    parts = [f"{k}={_escape_partition_value(v)}" for k, v in zip(keys, values)]
    return "/".join([path.rstrip("/"), *parts])


def _escape_partition_value(value: str | None) -> str:
    """Escape a partition value the way Spark names partition folders."""
    if not value:
        return "__HIVE_DEFAULT_PARTITION__"
    special = set('"#%\'*/:=?\\\x7f{[]^') | {chr(c) for c in range(0x20)}
    return "".join(f"%{ord(ch):02X}" if ch in special else ch for ch in value)


def clear_batches(spark: SparkSession, schema: StructType, path: str, keys: tuple[str, ...],
                  batches: list[tuple[str, ...]]) -> None:
    """Replace each listed batch folder by an empty set (header only)."""
    empty = spark.createDataFrame([], schema)
    for values in batches:
        empty.write.mode("overwrite").options(**WRITE_OPTIONS).csv(partition_dir(path, keys, values))


def read_outputs(spark: SparkSession, path: str, schema: StructType,
                 keys: tuple[str, ...] = BATCH_KEYS) -> DataFrame:
    """Read a written set back, partition columns as strings (no leading-zero loss)."""
    full = StructType(list(schema.fields) + [StructField(k, StringType()) for k in keys])
    return spark.read.schema(full).options(**READ_OPTIONS).csv(path)


def _stale(spark: SparkSession, path: str, schema: StructType, keys: tuple[str, ...], empty: DataFrame) -> list[tuple[str, ...]]:
    """Of the partitions that have no rows now, those where an earlier run left some; only their folders are read."""
    earlier = read_outputs(spark, path, schema, keys).select(*keys)
    return [tuple(r) for r in earlier.join(empty, list(keys), "left_semi").distinct().collect()]


def write_sets(accepted: DataFrame, rejected: DataFrame, root: str, batches: DataFrame,
               keys: tuple[str, ...] = BATCH_KEYS, on_empty: str = "replace") -> None:
    """Write accepted rows under ``<root>/glue-job/output`` and rejected rows under ``<root>/glue-job/reject``.

    ``batches`` lists the partitions this run processed (batches, or files) with ``accepted_rows`` and
    ``rejected_rows``. Where one has no rows of a set, what an earlier run wrote there is
    emptied (``on_empty='replace'``) or kept (``'skip'``).
    """
    if on_empty not in ("replace", "skip"):
        raise ValueError("on_empty must be 'replace' or 'skip'")
    spark = accepted.sparkSession
    for df, name, count in ((accepted, ACCEPTED, "accepted_rows"), (rejected, REJECTED, "rejected_rows")):
        path = f"{root.rstrip('/')}/{name}"
        write_replacing(df, path, keys)
        if on_empty == "replace":
            schema = StructType([f for f in df.schema.fields if f.name not in keys])
            empty = batches.filter(F.col(count) == 0).select(*[F.col(k).cast("string").alias(k) for k in keys])
            clear_batches(spark, schema, path, keys, _stale(spark, path, schema, keys, empty))
