"""End-to-end batch jobs: gate the landed files, then validate, clean and write.

The gate runs on the content table; records of passing files are bound to
their own header by name, tagged by the standard rules, cleaned and written
per batch. Row counts per file are aggregated once and then summed per gate
run or per batch, so a file seen by several runs is never re-read per run.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.contract import Contract
from sluice.operators.cleaning import accepted_listings, rejected_listings
from sluice.operators.gate import (PASS, audit_objects, bind_columns_by_name, gate_run, gate_runs_seen,
                                   object_summary)
from sluice.operators.rules import count_split, tag_reject_reasons
from sluice.plans.etl import save_summary
from sluice.plans.sinks import BATCH_KEYS, clustered, write_sets
from sluice.presets import LISTINGS
from sluice.session import saved
from sluice.sources.objects import latest_versions, select_batch_objects


def gate(objects: DataFrame, lines: DataFrame, contract: Contract = LISTINGS) -> DataFrame:
    """Per-object audit with the summary columns later stages need (one row per object version)."""
    return audit_objects(objects, object_summary(lines, contract), contract)


def tagged_records(lines: DataFrame, audit: DataFrame, contract: Contract = LISTINGS) -> DataFrame:
    return tag_reject_reasons(bind_columns_by_name(lines, audit, contract), contract)


def run_gate(runs: DataFrame, objects: DataFrame, lines: DataFrame, out_root: str,
             contract: Contract = LISTINGS) -> DataFrame:
    """The daily gate for every trigger; keeps each run's per-file audit and returns the verdicts."""
    audit = gate(objects, lines, contract)
    seen = gate_runs_seen(runs, audit)
    root = out_root.rstrip("/")
    (seen.select("run_id", "bucket", "batch_folder", "object_id", "object_key", "file_name",
                 "status", "reason", "destination")
     .write.mode("overwrite").parquet(f"{root}/gate-audit"))
    return save_summary(gate_run(runs, seen, contract), f"{root}/gate-verdicts")


def scheduled_batch_run(runs: DataFrame, objects: DataFrame, lines: DataFrame, out_root: str,
                        contract: Contract = LISTINGS, on_empty: str = "replace") -> DataFrame:
    """Gate every trigger; for Pass runs count the accepted and rejected records of the files the
    run saw. Each day's outputs hold the rows of that day's latest Pass run."""
    root = out_root.rstrip("/")
    audit = saved(gate(objects, lines, contract), "file_audit")
    seen = gate_runs_seen(runs, audit)
    seen.select("run_id", "bucket", "batch_folder", "object_id", "object_key", "file_name", "status", "reason",
                "destination").write.mode("overwrite").parquet(f"{root}/gate-audit")
    seen = seen.sparkSession.read.parquet(f"{root}/gate-audit")
    verdicts = gate_run(runs, seen, contract)

    tagged = saved(tagged_records(lines, audit, contract), "tagged_records")
    per_object = saved(count_split(tagged, ["object_id"]), "file_counts")
    passed_seen = seen.filter(F.col("status") == PASS).select("run_id", "object_id")
    per_run = (passed_seen.join(per_object, "object_id", "left")
               .groupBy("run_id")
               .agg(F.sum("accepted_rows").alias("accepted_rows"), F.sum("rejected_rows").alias("rejected_rows")))
    ok = F.col("status") == PASS
    summary = (verdicts.join(per_run, "run_id", "left")
               .select("run_id", "batch_folder", "status", "reason",
                       F.when(ok, F.coalesce(F.col("accepted_rows"), F.lit(0))).cast("long").alias("accepted_rows"),
                       F.when(ok, F.coalesce(F.col("rejected_rows"), F.lit(0))).cast("long").alias("rejected_rows")))
    summary = save_summary(summary, f"{root}/runs")

    # The day's outputs come from its latest Pass run (a rerun replaces the day).
    order = F.struct("triggered_at", "run_id")
    latest_pass = (verdicts.filter(ok).join(runs.select("run_id", "triggered_at"), "run_id")
                   .groupBy("bucket", "batch_folder").agg(F.max_by("run_id", order).alias("run_id")))
    files = passed_seen.join(latest_pass.select("run_id"), "run_id", "left_semi").select("object_id").distinct()
    files = saved(files, "written_files")
    rows = clustered(tagged.join(files, "object_id", "left_semi"))
    per_batch = (files.join(audit.select("object_id", *BATCH_KEYS), "object_id").join(per_object, "object_id").groupBy(*BATCH_KEYS)
                 .agg(F.sum("accepted_rows").alias("accepted_rows"), F.sum("rejected_rows").alias("rejected_rows")))
    batches = latest_pass.select(*BATCH_KEYS).join(per_batch, list(BATCH_KEYS), "left").fillna(0, ["accepted_rows", "rejected_rows"])
    write_sets(accepted_listings(rows, contract, keep=BATCH_KEYS), rejected_listings(rows, contract, keep=BATCH_KEYS),
               f"{root}/etl", batches, on_empty=on_empty)
    return summary


def backfill_batches(objects: DataFrame, lines: DataFrame, from_date: date | str, to_date: date | str,
                     out_root: str, contract: Contract = LISTINGS) -> DataFrame:
    """Re-run gate and ETL for every batch folder in [from_date, to_date], whatever the upload
    times; the latest version of each key counts. Every batch in range has its outputs replaced,
    batches outside the range are untouched."""
    root = out_root.rstrip("/")
    in_range = select_batch_objects(objects, from_date, to_date).select("object_id")
    versions = latest_versions(objects.join(in_range, "object_id", "left_semi"), ["bucket", "object_key"])
    range_lines = lines.join(versions.select("object_id"), "object_id", "left_semi")
    audit = saved(gate(versions, range_lines, contract), "file_audit")
    tagged = saved(tagged_records(range_lines, audit, contract), "tagged_records")

    files = audit.groupBy(*BATCH_KEYS).agg(F.count(F.lit(1)).alias("n_files"),
                                            F.count_if(F.col("status") == PASS).alias("n_passed"))
    rows = count_split(tagged, list(BATCH_KEYS))
    ok = F.col("n_passed") > 0
    summary = (files.join(rows, list(BATCH_KEYS), "left")
               .select("bucket", "batch_folder",
                       F.when(ok, F.lit("Pass")).otherwise(F.lit("Fail")).alias("status"),
                       F.when(~ok, F.lit(contract.reason("none_passed"))).alias("reason"),
                       "n_files", "n_passed",
                       F.when(ok, F.coalesce(F.col("accepted_rows"), F.lit(0))).cast("long").alias("accepted_rows"),
                       F.when(ok, F.coalesce(F.col("rejected_rows"), F.lit(0))).cast("long").alias("rejected_rows")))
    summary = save_summary(summary, f"{root}/backfill")
    batches = summary.select(*BATCH_KEYS, F.coalesce("accepted_rows", F.lit(0)).alias("accepted_rows"),
                             F.coalesce("rejected_rows", F.lit(0)).alias("rejected_rows"))
    written = clustered(tagged)
    write_sets(accepted_listings(written, contract, keep=BATCH_KEYS),
               rejected_listings(written, contract, keep=BATCH_KEYS),
               f"{root}/etl", batches, on_empty="replace")
    return summary


def gate_etl_consistency(objects: DataFrame, lines: DataFrame, contract: Contract = LISTINGS) -> DataFrame:
    """Files the gate passes but whose every bound record the standard rules reject (or that have none)."""
    audit = saved(gate(objects, lines, contract), "file_audit")
    per_object = count_split(tagged_records(lines, audit, contract), ["object_id"])
    return (audit.filter(F.col("status") == PASS).select("object_id")
            .join(per_object, "object_id", "left")
            .fillna(0, ["accepted_rows", "rejected_rows"])
            .filter(F.col("accepted_rows") == 0)
            .select("object_id", (F.col("accepted_rows") + F.col("rejected_rows")).cast("long").alias("records"),
                    F.col("rejected_rows").cast("long").alias("rejected")))
