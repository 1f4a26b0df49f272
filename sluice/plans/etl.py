"""ETL jobs over records of passed files.

``etl_run`` serves ETL requests: it reconciles each request's manifest with
the files present in its validated folder, tags and cleans the batch's
records and writes both sets per batch. The manifest is advisory; only a
folder with no CSV file stops a request. Every job is set-based: all
requests, batches and files of a run are processed in one plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from sluice.contract import Contract
from sluice.functions.paths import file_stem, storage_url
from sluice.operators.cleaning import accepted_listings, listing_sets, rejected_listings
from sluice.operators.manifest import present_files, reconcile_manifest
from sluice.operators.reports import with_batch
from sluice.operators.rules import count_split, tag_reject_reasons
from sluice.plans.file_sinks import TARGET, gathered, write_gathered
from sluice.plans.sinks import ACCEPTED, BATCH_KEYS, READ_OPTIONS, REJECTED, clustered, write_sets
from sluice.presets import LISTINGS
from sluice.session import saved


def _counts_or_zero(df: DataFrame, cols=("accepted_rows", "rejected_rows")) -> DataFrame:
    for c in cols:
        df = df.withColumn(c, F.coalesce(F.col(c), F.lit(0)).cast("long"))
    return df


def save_summary(df: DataFrame, path: str) -> DataFrame:
    """Write a job's summary table and return it read back (lineage cut, cheap to reuse)."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def etl_run(requests: DataFrame, objects: DataFrame, records: DataFrame, out_root: str,
            contract: Contract = LISTINGS, on_empty: str = "replace") -> DataFrame:
    """Run the ETL for every request; returns one summary row per request."""
    present = present_files(requests, objects, contract.suffix)
    recon = reconcile_manifest(requests, present)
    present_urls = present.select("request_id", storage_url(F.col("bucket"), F.col("object_key")).alias("source_file"))

    tagged = tag_reject_reasons(records, contract)
    # Counted once for each file; requests and batches add up those counts.
    per_file = saved(count_split(tagged, ["source_file"]), "file_counts")
    per_request = (present_urls.join(per_file, "source_file", "left")
                   .groupBy("request_id")
                   .agg(F.sum("accepted_rows").alias("accepted_rows"), F.sum("rejected_rows").alias("rejected_rows")))
    fatal = F.col("fatal")
    summary = (recon.join(per_request, "request_id", "left")
               .select("request_id",
                       F.when(fatal, F.lit("Failed")).otherwise(F.lit("Succeeded")).alias("status"),
                       F.when(fatal, F.lit(contract.reason("no_csv"))).alias("error"),
                       "manifest_count", "present_count", "missing", "extra",
                       F.when(~fatal, F.coalesce(F.col("accepted_rows"), F.lit(0))).cast("long").alias("accepted_rows"),
                       F.when(~fatal, F.coalesce(F.col("rejected_rows"), F.lit(0))).cast("long").alias("rejected_rows")))

    batch_files = (present_urls.join(requests.select("request_id", "bucket", F.col("date_folder").alias("batch_folder")),
                                     "request_id")
                   .select("source_file", "bucket", "batch_folder").distinct())
    batch_files = saved(batch_files, "batch_files")
    batch_rows = clustered(tagged.join(batch_files, "source_file"))
    batches = _counts_or_zero(batch_files.join(per_file, "source_file", "left").groupBy(*BATCH_KEYS)
                              .agg(F.sum("accepted_rows").alias("accepted_rows"), F.sum("rejected_rows").alias("rejected_rows")))
    write_sets(accepted_listings(batch_rows, contract, keep=BATCH_KEYS),
               rejected_listings(batch_rows, contract, keep=BATCH_KEYS),
               out_root, batches, on_empty=on_empty)
    return save_summary(summary, f"{out_root.rstrip('/')}/requests")


def write_batch_outputs(records: DataFrame, out_root: str, contract: Contract = LISTINGS,
                        on_empty: str = "replace") -> DataFrame:
    """Write each batch's accepted and rejected rows to its own folders; returns counts per batch."""
    tagged = with_batch(tag_reject_reasons(records, contract))
    batches = save_summary(count_split(tagged, list(BATCH_KEYS)), f"{out_root.rstrip('/')}/batches")
    rows = clustered(tagged)
    write_sets(accepted_listings(rows, contract, keep=BATCH_KEYS),
               rejected_listings(rows, contract, keep=BATCH_KEYS),
               out_root, batches, on_empty=on_empty)
    return batches


#: Files of one name in nested folders are told apart by a hash of their whole path.
PER_SOURCE_KEYS = ("bucket", "batch_folder", "source", "file_id")
#: Marks the catalog tables that this library made, and may replace.
OWNER = "Listing outputs written by sluice"


def write_per_source_outputs(records: DataFrame, out_root: str, contract: Contract = LISTINGS) -> DataFrame:
    """One accepted and one rejected output per source file, under its batch's folders."""
    tagged = (with_batch(tag_reject_reasons(records, contract))
              .withColumn("source", file_stem(F.col("source_file"), contract.suffix))
              .withColumn("file_id", F.hex(F.xxhash64("source_file"))))
    root = out_root.rstrip("/")
    counts = saved(count_split(tagged, ["source_file", *PER_SOURCE_KEYS]), "file_counts")
    write_gathered(listing_sets(gathered(tagged, counts, root, PER_SOURCE_KEYS), contract, (TARGET, "_end")), root, PER_SOURCE_KEYS)
    files = (counts
             .select("source_file", "bucket", "batch_folder", F.col("source").alias("stem"),
                     "accepted_rows", "rejected_rows"))
    return save_summary(files, f"{root}/files")


def register_output_tables(spark: SparkSession, out_root: str, accepted_schema, rejected_schema,
                           names: tuple[str, str] = ("accepted_listings", "rejected_listings"),
                           keys: tuple[str, ...] = BATCH_KEYS) -> list[str]:
    """Publish the accepted and rejected outputs as external CSV tables in the session catalog.

    A table of that name is replaced only if this library made it; any other stops the job.
    """
    root = out_root.rstrip("/")
    for name, schema, folder in ((names[0], accepted_schema, ACCEPTED), (names[1], rejected_schema, REJECTED)):
        full = StructType([f for f in schema.fields if f.name not in keys]
                          + [StructField(k, StringType()) for k in keys])
        if spark.catalog.tableExists(name):
            if spark.catalog.getTable(name).description != OWNER:
                raise ValueError(f"the catalog has a table {name} that this library did not make")
            spark.sql(f"DROP TABLE {name}")
        spark.catalog.createTable(name, path=f"{root}/{folder}", source="csv", schema=full, description=OWNER, **READ_OPTIONS)
    return list(names)
