"""Incremental intake driven by arrival notices, exactly once across restarts.

Arrival notices (rows shaped like ``landed_objects``) stream in from a file
source. A keyed state remembers which files were gated, so of each key only the
version noticed first goes on. Each micro-batch is then handled by ``foreachBatch``:

1. gate the new versions against the content table, of which only their lines are kept;
2. bind, tag and count the records of passing files and write their
   accepted and rejected rows under the file's own batch folder;
3. write what the micro-batch adds to the status of every batch folder it touched.

No micro-batch reads what earlier ones wrote. Every output of micro-batch ``n`` goes to a
``batch_id=n`` folder that is overwritten, never appended, so a micro-batch replayed after
a failure rewrites the same rows. Progress and state live in the stream checkpoint; a
restart resumes after the last committed micro-batch. Late notices simply join the
folder named in their key, so no arrival is dropped for lateness.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from sluice.contract import Contract
from sluice.operators.cleaning import accepted_listings, rejected_listings
from sluice.operators.gate import PASS, audit_objects, bind_columns_by_name, object_summary
from sluice.operators.rules import count_split, tag_reject_reasons
from sluice.plans.sinks import WRITE_OPTIONS
from sluice.presets import INPUT_PREFIX, LISTINGS
from sluice.session import saved

AUDIT = "arrivals"
COUNTS = "object_counts"
STATUS = "batch_status"


def notice_stream(spark: SparkSession, notices_path: str, schema: StructType,
                  max_files_per_trigger: int = 1) -> DataFrame:
    """A stream of arrival notices from Parquet files, oldest file first."""
    return (spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(notices_path))


def first_noticed(notices: DataFrame) -> DataFrame:
    """Of each input file's key, the version noticed first (ties: smaller id), once and for all.

    The stream's state has one flag for each key. Notices have to arrive in order, at
    least from one micro-batch to the next.
    """
    arrived = notices.filter(F.col("noticed_at").isNotNull() & F.col("object_key").startswith(INPUT_PREFIX) & ~F.col("object_key").endswith("/"))

    def first(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if not state.exists:
            state.update((True,))
            # Most keys have one notice, which needs no sorting.
            firsts = [part if len(part) == 1 else part.sort_values(["noticed_at", "object_id"]).head(1) for part in parts]
            yield firsts[0] if len(firsts) == 1 else min(firsts, key=lambda row: (row["noticed_at"].iloc[0], row["object_id"].iloc[0]))

    return arrived.groupBy("bucket", "object_key").applyInPandasWithState(first, arrived.schema, "gated boolean", "append", GroupStateTimeout.NoTimeout)


def _batch_path(root: str, table: str, batch_id: int) -> str:
    return f"{root}/{table}/batch_id={batch_id}"


class ArrivalIntake:
    """The per-micro-batch work of the arrival stream; outputs go under ``out_root``."""

    def __init__(self, lines: DataFrame, out_root: str, contract: Contract = LISTINGS, process_rows: bool = True):
        self.lines = lines
        self.root = out_root.rstrip("/")
        self.contract = contract
        self.process_rows = process_rows

    def __call__(self, first: DataFrame, batch_id: int) -> None:
        first = saved(first, "noticed_files")
        content = saved(self.lines.join(first.select("object_id"), "object_id", "left_semi"), "noticed_lines")
        audit = saved(audit_objects(first, object_summary(content, self.contract), self.contract), "file_audit")
        (audit.select("bucket", "object_key", "object_id", "batch_folder", "status", "reason", "noticed_at")
         .write.mode("overwrite").parquet(_batch_path(self.root, AUDIT, batch_id)))

        if self.process_rows:
            tagged = saved(tag_reject_reasons(bind_columns_by_name(content, audit, self.contract), self.contract), "tagged_records")
            keys = ("batch_folder", "object_id")
            for name, df in (("output", accepted_listings(tagged, self.contract, keep=keys)),
                             ("reject", rejected_listings(tagged, self.contract, keep=keys))):
                (df.hint("rebalance", "batch_folder").write.mode("overwrite").partitionBy("batch_folder")
                 .options(**WRITE_OPTIONS)
                 .csv(_batch_path(self.root, name, batch_id)))
            counts = (audit.filter(F.col("status") == PASS).select("object_id", "batch_folder")
                      .join(count_split(tagged, ["object_id"]), "object_id", "left")
                      .fillna(0, ["accepted_rows", "rejected_rows"]))
            counts.write.mode("overwrite").parquet(_batch_path(self.root, COUNTS, batch_id))

        batch_status(audit).write.mode("overwrite").parquet(_batch_path(self.root, STATUS, batch_id))


def batch_status(audit: DataFrame) -> DataFrame:
    """Per (bucket, batch folder): files gated, passed, failed and the latest notice."""
    return (audit.groupBy("bucket", "batch_folder")
            .agg(F.count(F.lit(1)).alias("n_files"),
                 F.count_if(F.col("status") == PASS).alias("n_passed"),
                 F.count_if(F.col("status") != PASS).alias("n_failed"),
                 F.max("noticed_at").alias("last_noticed_at")))


def run_intake(notices: DataFrame, lines: DataFrame, out_root: str, checkpoint: str,
               contract: Contract = LISTINGS, process_rows: bool = True) -> StreamingQuery:
    """Start the intake on a notice stream; ``availableNow`` processes what has arrived and stops."""
    return (first_noticed(notices).writeStream
            .foreachBatch(ArrivalIntake(lines, out_root, contract, process_rows))
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start())


def gated_files(spark: SparkSession, out_root: str) -> DataFrame:
    """Final rows: one per gated key with the chosen version and its status."""
    return (spark.read.parquet(f"{out_root.rstrip('/')}/{AUDIT}")
            .select("bucket", "object_key", "object_id", "batch_folder", "status", "reason"))


def file_row_counts(spark: SparkSession, out_root: str) -> DataFrame:
    return (spark.read.parquet(f"{out_root.rstrip('/')}/{COUNTS}")
            .select("object_id", "batch_folder", F.col("accepted_rows").cast("long"),
                    F.col("rejected_rows").cast("long")))


def current_batch_status(spark: SparkSession, out_root: str) -> DataFrame:
    """The status of each batch folder after all micro-batches so far."""
    added = spark.read.parquet(f"{out_root.rstrip('/')}/{STATUS}")
    return added.groupBy("bucket", "batch_folder").agg(
        *[F.sum(c).alias(c) for c in ("n_files", "n_passed", "n_failed")], F.max("last_noticed_at").alias("last_noticed_at"))
