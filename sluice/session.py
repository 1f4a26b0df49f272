"""Session-level helpers: where jobs put the folders they write.

Jobs that write outputs take an explicit output root. When a caller does not
give one, the job uses a fresh folder under the cluster's shared checkpoint
folder (``spark.checkpoint.dir``), never a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder named by ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder for outputs")
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run of a named job under the shared folder."""
    return f"{shared_root(spark)}/sluice/{name}/{uuid.uuid4().hex}"


def saved(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write df to a new folder under the shared folder and read it back.

    The plan above starts from files that every executor sees, so a lost
    executor costs a re-read and not the whole history, and both sides of a
    later join are plain exchanges, which adaptive execution can split.
    """
    path = run_folder(df.sparkSession, name)
    df.write.option("compression", compression).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
