"""The plain CSV read of a folder whose files all carry the contract's header.

Files that may have other headers, quoted line breaks in large files, or names that
Spark's file sources skip are read by ``sluice.sources.storage`` and ``records`` instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from sluice.contract import Contract
from sluice.functions.paths import file_stem
from sluice.presets import LISTINGS


def scan_csv(spark: SparkSession, path: str, contract: Contract = LISTINGS, multi_line: bool = False) -> DataFrame:
    """The CSV files of one folder as an all-string table, with ``source_file``.

    Fields are read by position; each file's header is checked against the
    contract's names in order, and a file whose header differs makes the read
    fail rather than silently scramble columns. Files with other headers go
    through the gate and ``bind_columns_by_name`` instead. With ``multi_line``, quoted
    fields may hold line breaks, and each file is read by one task.
    """
    schema = StructType([StructField(h, StringType()) for h in contract.headers])
    df = (spark.read.schema(schema).option("header", True).option("enforceSchema", False)
          .option("escape", '"').option("multiLine", multi_line).csv(path))
    out = df.select(F.col("_metadata.file_path").alias("source_file"),
                    *[F.col(h).alias(c) for h, c in zip(contract.headers, contract.record_columns)])
    return out.withColumn("source_file", F.url_decode(F.regexp_replace("source_file", "\\+", "%2B")))


def with_source_file(df: DataFrame, contract: Contract = LISTINGS) -> DataFrame:
    """Add ``Data_Lineage_ID``: the decoded file name without its ending."""
    return df.withColumn("Data_Lineage_ID", file_stem(F.col("source_file"), contract.suffix))
