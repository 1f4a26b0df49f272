"""Runnable jobs: each reads the intake tables under ``root`` and returns a DataFrame.

Every function here has the signature ``(spark, root) -> DataFrame`` so a
scheduler, a notebook or a test can run any job by name. Jobs that write
outputs put them in a new folder under the cluster's shared folder unless an
output root is passed. Jobs over a range of dates, or that stamp a run's time,
take these as further arguments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators import approx, classify, density, gate, history, linkage, manifest, reports, snapshot, storage, transforms
from sluice.operators.cleaning import accepted_listings, rejected_listings
from sluice.operators.rules import tag_reject_reasons
from sluice.plans import batch, etl, strict
from sluice.plans.sinks import ACCEPTED, BATCH_KEYS, REJECTED, read_outputs
from sluice.presets import LISTINGS
from sluice.session import run_folder, saved
from sluice.sources import lines as line_source
from sluice.sources import objects as object_source
from sluice.sources.tables import Intake


def _t(spark: SparkSession, root: str) -> Intake:
    return Intake(spark, root)


def _summary(spark: SparkSession, root: str) -> DataFrame:
    return gate.object_summary(_t(spark, root).lines)


def _audit(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return batch.gate(t.objects, t.lines)


# ---- storage listing ------------------------------------------------------

def list_landed_files(spark, root):
    return object_source.list_landed_files(_t(spark, root).objects)


def select_batch_objects(spark, root, from_date, to_date):
    return object_source.select_batch_objects(_t(spark, root).objects, from_date, to_date)


def replaced_objects(spark, root):
    return storage.replaced_objects(_t(spark, root).objects)


def late_arrivals(spark, root):
    t = _t(spark, root)
    return storage.late_arrivals(t.runs, t.objects)


def notice_lag_report(spark, root):
    return storage.notice_lag_report(_t(spark, root).objects)


def file_name_collisions(spark, root):
    return storage.file_name_collisions(_t(spark, root).objects)


# ---- content and gate -----------------------------------------------------

def parse_raw_records(spark, root):
    return line_source.parse_raw_records(_t(spark, root).lines)


def check_extension(spark, root):
    return gate.check_extension(_t(spark, root).objects)


def check_encoding(spark, root):
    return gate.check_encoding(_summary(spark, root))


def check_min_records(spark, root):
    return gate.check_min_records(_t(spark, root).objects, _summary(spark, root))


def check_header(spark, root):
    return gate.check_header(_summary(spark, root))


def check_usable_rows(spark, root):
    return gate.check_usable_rows(_summary(spark, root))


def normalize_file_headers(spark, root):
    return gate.normalize_file_headers(_summary(spark, root))


def header_variants(spark, root):
    return gate.header_variants(_t(spark, root).lines)


def file_audit(spark, root):
    t = _t(spark, root)
    return gate.file_audit(t.objects, t.lines)


def check_batch_schema(spark, root):
    return storage.check_batch_schema(_audit(spark, root))


def gate_failure_reasons_by_day(spark, root):
    return storage.gate_failure_reasons_by_day(_audit(spark, root))


def batch_verdict(spark, root):
    return gate.batch_verdict(_t(spark, root).runs, _audit(spark, root))


def admit_passed_rows(spark, root):
    return gate.admit_passed_rows(_t(spark, root).lines, saved(_audit(spark, root), "file_audit"))


def bind_columns_by_name(spark, root):
    t = _t(spark, root)
    return gate.bind_columns_by_name(t.lines, saved(batch.gate(t.objects, t.lines), "file_audit"))


def gate_run(spark, root, out_root=None):
    t = _t(spark, root)
    return batch.run_gate(t.runs, t.objects, t.lines, out_root or run_folder(spark, "gate_run"))


def gate_etl_consistency(spark, root):
    t = _t(spark, root)
    return batch.gate_etl_consistency(t.objects, t.lines)


def manifest_reconciliation(spark, root):
    t = _t(spark, root)
    return manifest.reconcile_manifest(t.requests, manifest.present_files(t.requests, t.objects))


# ---- records: rules and transforms ----------------------------------------

def tag_reject_reasons_job(spark, root):
    return tag_reject_reasons(_t(spark, root).records)


def accepted_listings_job(spark, root):
    return accepted_listings(tag_reject_reasons(_t(spark, root).records), keep=("source_file",))


def rejected_listings_job(spark, root):
    return rejected_listings(tag_reject_reasons(_t(spark, root).records), keep=("source_file",))


def clean_listing_names(spark, root):
    return transforms.clean_listing_names(_t(spark, root).records)


def fill_address_from_name(spark, root):
    return transforms.fill_address_from_name(_t(spark, root).records)


def default_listing_type(spark, root):
    return transforms.default_listing_type(_t(spark, root).records)


def parse_limits(spark, root):
    return transforms.parse_limits(_t(spark, root).records)


def parse_expiration_dates(spark, root):
    return transforms.parse_expiration_dates(_t(spark, root).records)


def split_coordinates(spark, root):
    return transforms.split_coordinates(_t(spark, root).records)


def truncate_grid_coordinates(spark, root):
    return transforms.truncate_grid_coordinates(_t(spark, root).records)


def lineage_ids(spark, root):
    return transforms.lineage_ids(_t(spark, root).records)


def source_file_stems(spark, root):
    return transforms.source_file_stems(_t(spark, root).records)


def title_case_fields(spark, root):
    return transforms.title_case_fields(_t(spark, root).records)


def cross_fill_name_address(spark, root):
    return transforms.cross_fill_name_address(_t(spark, root).records)


def stamped_lineage_ids(spark, root, run_ts):
    return transforms.stamped_lineage_ids(_t(spark, root).records, run_ts)


# ---- records: reports -----------------------------------------------------

def split_counts(spark, root):
    return reports.split_counts(_t(spark, root).records)


def reject_reason_counts(spark, root):
    return reports.reject_reason_counts(_t(spark, root).records)


def run_summary(spark, root):
    return reports.run_summary(_t(spark, root).records)


def daily_quality_report(spark, root):
    return reports.daily_quality_report(_t(spark, root).records)


def file_quality_scores(spark, root):
    return reports.file_quality_scores(_t(spark, root).records)


def date_format_mix(spark, root):
    return reports.date_format_mix(_t(spark, root).records)


def ambiguous_date_values(spark, root):
    return reports.ambiguous_date_values(_t(spark, root).records)


def date_order_inference(spark, root):
    return reports.date_order_inference(_t(spark, root).records)


def column_profile(spark, root):
    return reports.column_profile(_t(spark, root).records)


def top_operators(spark, root):
    return reports.top_operators(_t(spark, root).records)


def daily_volume_trend(spark, root):
    return reports.daily_volume_trend(_t(spark, root).records)


def blank_key_accepts(spark, root):
    return reports.blank_key_accepts(_t(spark, root).records)


def approx_column_profile(spark, root):
    return approx.approx_column_profile(_t(spark, root).records)


def approx_distinct_addresses(spark, root):
    return approx.approx_distinct_addresses(_t(spark, root).records)


def approx_limit_quantiles(spark, root):
    return approx.approx_limit_quantiles(_t(spark, root).records)


def approx_top_names(spark, root):
    return approx.approx_top_names(_t(spark, root).records)


def resubmission_groups(spark, root):
    return linkage.resubmission_groups(_t(spark, root).records)


def listing_entity_resolution(spark, root):
    return linkage.listing_entity_resolution(_t(spark, root).records)


def listing_snapshot_merge(spark, root):
    return snapshot.listing_snapshot(_t(spark, root).records)


def listing_type_classifier(spark, root):
    return classify.listing_type_classifier(_t(spark, root).records)


# ---- listings reported again and again --------------------------------------

def listing_history(spark, root):
    return history.listing_history(_t(spark, root).submissions)


def lapsed_permits(spark, root):
    return history.lapsed_permits(_t(spark, root).submissions)


def reject_followup(spark, root):
    return history.reject_followup(_t(spark, root).submissions)


def listing_density(spark, root):
    return density.listing_density(_t(spark, root).submissions)


# ---- jobs that write ------------------------------------------------------

def etl_run(spark, root, out_root=None):
    t = _t(spark, root)
    return etl.etl_run(t.requests, t.objects, t.records, out_root or run_folder(spark, "etl_run"))


def write_batch_outputs(spark, root, out_root=None):
    return etl.write_batch_outputs(_t(spark, root).records, out_root or run_folder(spark, "write_batch_outputs"))


def write_per_source_outputs(spark, root, out_root=None):
    return etl.write_per_source_outputs(_t(spark, root).records,
                                        out_root or run_folder(spark, "write_per_source_outputs"))


def register_output_tables(spark, root, out_root=None):
    """Write the batch outputs, publish both sets as catalog tables and read them back per batch."""
    out = out_root or run_folder(spark, "register_output_tables")
    records = _t(spark, root).records
    etl.write_batch_outputs(records, out)
    tagged = tag_reject_reasons(records)
    names = etl.register_output_tables(spark, out, accepted_listings(tagged).schema, rejected_listings(tagged).schema)
    acc = spark.table(names[0]).groupBy(*BATCH_KEYS).agg(F.count(F.lit(1)).alias("rows")).withColumn("table", F.lit(names[0]))
    rej = spark.table(names[1]).groupBy(*BATCH_KEYS).agg(F.count(F.lit(1)).alias("rows")).withColumn("table", F.lit(names[1]))
    return acc.unionByName(rej).select("table", *BATCH_KEYS, "rows")


def scheduled_batch_run(spark, root, out_root=None):
    t = _t(spark, root)
    return batch.scheduled_batch_run(t.runs, t.objects, t.lines, out_root or run_folder(spark, "scheduled_batch_run"))


def backfill_batches(spark, root, from_date, to_date, out_root=None):
    t = _t(spark, root)
    return batch.backfill_batches(t.objects, t.lines, from_date, to_date,
                                  out_root or run_folder(spark, "backfill_batches"))


def strict_reject_reasons(spark, root):
    t = _t(spark, root)
    return strict.strict_reject_reasons(t.objects, t.lines)


def field_count_rejects(spark, root):
    t = _t(spark, root)
    return strict.field_count_rejects(t.objects, t.lines)


def schema_mismatch_rejects(spark, root):
    t = _t(spark, root)
    return strict.schema_mismatch_rejects(t.objects, t.lines)


def strict_etl_run(spark, root, run_ts, out_root=None):
    t = _t(spark, root)
    return strict.strict_etl_run(t.objects, t.lines, out_root or run_folder(spark, "strict_etl_run"), run_ts,
                                 table_names=("strict_accepted_listings", "strict_rejected_listings"))


def read_batch_outputs(spark: SparkSession, out_root: str):
    """The accepted and rejected sets a batch job wrote, read back exactly."""
    empty = tag_reject_reasons(spark.createDataFrame([], _records_schema()))
    acc_schema = accepted_listings(empty).schema
    rej_schema = rejected_listings(empty).schema
    root = out_root.rstrip("/")
    return read_outputs(spark, f"{root}/{ACCEPTED}", acc_schema), read_outputs(spark, f"{root}/{REJECTED}", rej_schema)


def _records_schema() -> str:
    return "source_file string, " + ", ".join(f"{c} string" for c in LISTINGS.record_columns)
