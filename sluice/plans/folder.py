"""The daily job on a storage folder: gate its files, then validate, clean and write their rows."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.contract import Contract
from sluice.operators.cleaning import accepted_listings, rejected_listings
from sluice.operators.gate import PASS
from sluice.operators.rules import count_split
from sluice.plans.batch import gate, tagged_records
from sluice.plans.etl import save_summary
from sluice.plans.sinks import BATCH_KEYS, clustered, write_sets
from sluice.presets import LISTINGS
from sluice.session import saved
from sluice.sources.records import scan_records
from sluice.sources.storage import stored_files

AUDIT_COLUMNS = ("object_id", "bucket", "object_key", "batch_folder", "file_name", "status", "reason", "destination", "header_line", "names")


def run_folder(spark: SparkSession, root: str, first: date, out_root: str, last: date | None = None,
               contract: Contract = LISTINGS, on_empty: str = "replace") -> DataFrame:
    """Run the batch of one date, or all batches up to a last date, on the files under a storage root.

    Every file of a batch is gated, with its status and reason kept in ``<out_root>/gate-audit``.
    Records of passing files go to ``<out_root>/glue-job/output`` (cleaned) and ``.../reject`` (with
    their reason), one partition folder for each bucket and batch; a rerun replaces those of
    its batches. Returns one row for each batch that has files.
    """
    days = [f"{first + timedelta(n):%d%m%Y}" for n in range(((last or first) - first).days + 1)]
    root_out = out_root.rstrip("/")
    files = saved(stored_files(spark, root, days), "stored_files")
    audit = save_summary(gate(files, scan_records(files, root), contract).select(*AUDIT_COLUMNS), f"{root_out}/gate-audit")
    passing = files.join(audit.filter(F.col("status") == PASS), "object_id", "left_semi")
    tagged = saved(tagged_records(scan_records(passing, root), audit, contract), "tagged_records")

    per_batch = audit.groupBy(*BATCH_KEYS).agg(F.count("*").alias("n_files"), F.count_if(F.col("status") == PASS).alias("n_passed"))
    passed = F.col("n_passed") > 0
    counts = [F.when(passed, F.coalesce(c, F.lit(0))).cast("long").alias(c) for c in ("accepted_rows", "rejected_rows")]
    summary = save_summary(per_batch.join(count_split(tagged, list(BATCH_KEYS)), list(BATCH_KEYS), "left").select(
        *BATCH_KEYS, "n_files", "n_passed", F.when(passed, "Pass").otherwise("Fail").alias("status"), *counts), f"{root_out}/folder-runs")
    rows = clustered(tagged)
    write_sets(accepted_listings(rows, contract, keep=BATCH_KEYS), rejected_listings(rows, contract, keep=BATCH_KEYS),
               root_out, summary.fillna(0, ["accepted_rows", "rejected_rows"]), on_empty=on_empty)
    return summary
