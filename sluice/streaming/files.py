"""Incremental intake straight from arriving files, where a replacing file takes its predecessor's place.

Each micro-batch gates the files stored since the last one and reads their records. What
it learns about files goes to a folder of its own, so a replay after a failure writes the
same again. The rows of passing files lie in one folder for each stored key: a newer version
overwrites it, and a failing one leaves it alone. So the outputs hold current versions
only, and no micro-batch looks at what earlier ones did.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from sluice.contract import Contract
from sluice.operators.cleaning import listing_sets
from sluice.operators.gate import PASS
from sluice.operators.rules import count_split, tag_reject_reasons
from sluice.plans.batch import gate, tagged_records
from sluice.plans.file_sinks import TARGET, gathered, write_gathered_tables
from sluice.plans.folder import AUDIT_COLUMNS
from sluice.presets import LISTINGS
from sluice.session import saved
from sluice.sources.records import scan_records
from sluice.sources.storage import SETTLED, arriving_files

FILES, ROWS = "files", "rows"
#: The folders that hold the rows of one stored key.
ROW_KEYS = ("bucket", "batch_folder", "file")


class FileIntake:
    """The work of one micro-batch of arrived files under a storage root."""

    def __init__(self, root: str, out_root: str, contract: Contract = LISTINGS):
        self.root, self.out, self.contract = root, out_root.rstrip("/"), contract

    def __call__(self, arrived: DataFrame, batch_id: int) -> None:
        files = saved(arrived, "arrived_files")
        if files.isEmpty():
            return
        audit = saved(gate(files, scan_records(files, self.root), self.contract).select(*AUDIT_COLUMNS, "uploaded_at"), "gated_files")
        passed = F.col("status") == PASS
        tagged = saved(tagged_records(scan_records(files.join(audit.filter(passed), "object_id", "left_semi"), self.root), audit, self.contract), "tagged_records")

        # A passing file has a usable record, so it always gets rows and what was there before goes.
        tagged = tagged.withColumn("file", F.hex(F.xxhash64("source_file")))
        per_file = saved(count_split(tagged, [*ROW_KEYS, "object_id"]), "file_counts")
        rows = gathered(tagged, per_file, self.out, ROW_KEYS, folders=(ROWS,))
        write_gathered_tables(listing_sets(rows, self.contract, (TARGET, "_end", "object_id")), self.out, ROW_KEYS, ROWS)

        counts = audit.join(per_file.select("object_id", "accepted_rows", "rejected_rows"), "object_id", "left")
        (counts.select("object_id", "bucket", "object_key", "uploaded_at", "status", "reason",
                       *[F.when(passed, F.coalesce(c, F.lit(0))).cast("long").alias(c) for c in ("accepted_rows", "rejected_rows")])
         .write.mode("overwrite").parquet(f"{self.out}/{FILES}/batch_id={batch_id}"))


def run_file_intake(spark: SparkSession, root: str, out_root: str, checkpoint: str, settled: int = SETTLED,
                    contract: Contract = LISTINGS) -> StreamingQuery:
    """Take in what has arrived under a storage root since the checkpoint's last run, then stop."""
    return (arriving_files(spark, root, settled).writeStream.foreachBatch(FileIntake(root, out_root, contract))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def arrived_files(spark: SparkSession, out_root: str) -> DataFrame:
    """One row for each file version taken in; `is_current` marks the latest passing one of its key."""
    files = spark.read.parquet(f"{out_root.rstrip('/')}/{FILES}").drop("batch_id")
    latest = Window.partitionBy("bucket", "object_key", "status").orderBy(F.desc("uploaded_at"))
    return files.withColumn("is_current", (F.col("status") == PASS) & (F.row_number().over(latest) == 1))


def current_rows(spark: SparkSession, out_root: str, contract: Contract = LISTINGS) -> DataFrame:
    """The rows of all current files: cleaned in `accepted`, or as received with their reason in `rejected`."""
    texts = [StructField(c, StringType()) for c in ("source_file", *contract.record_columns)]
    none = tag_reject_reasons(spark.createDataFrame([], StructType([StructField("object_id", LongType()), *texts])), contract)
    columns = listing_sets(none, contract, ("object_id",)).schema.fields
    # Folder names are texts: a batch folder such as 05012026 is not a number.
    keys = [StructField(k, StringType()) for k in ROW_KEYS]
    return spark.read.schema(StructType([*columns, *keys])).parquet(f"{out_root.rstrip('/')}/{ROWS}")
