"""Batch jobs: outputs read back exactly, reruns replace per batch, manifests reconcile."""

from __future__ import annotations

import os

import pytest

from pyspark.sql import functions as F

from sluice import jobs
from sluice.operators.cleaning import accepted_listings, listing_sets, rejected_listings
from sluice.operators.manifest import present_files, reconcile_manifest
from sluice.operators.reports import with_batch
from sluice.operators.rules import REASON, count_split, tag_reject_reasons
from sluice.plans import etl
from sluice.plans.file_sinks import TARGET, gathered, write_gathered
from sluice.plans.sinks import ACCEPTED, BATCH_KEYS, REJECTED, read_outputs
from sluice.sources.objects import select_batch_objects
from sluice.sources.tables import Intake
from tests.helpers import rows_of

RECORD_SCHEMA = ("source_file string, name string, address string, listing_type string, bedroom_limit string, "
                 "guest_limit string, expiration_date string, location string, grid_x string, grid_y string")


def records(spark, rows):
    return spark.createDataFrame(rows, RECORD_SCHEMA)


def test_row_rules(spark):
    # Made-up records for the test.
    src = "s3://b/validated-files/pass/01022026/f.csv"
    rows = [(None, None, "two", "x"), (" ", None, "1", "2"), (None, "5 elm st", None, None),
            ("inn", None, "-1", "x"), ("inn", None, " 2", "2"), ("inn", None, None, "2.0"),
            ("inn", None, "007", "3000000000")]
    df = records(spark, [(src, n, a, None, b, g, None, None, None, None) for n, a, b, g in rows])
    got = [r.Reject_Reason for r in tag_reject_reasons(df).collect()]
    assert got == ["Missing mandatory fields", None, None, "Invalid Bedroom Limit", "Invalid Bedroom Limit",
                   "Invalid Guest Limit", None]


def test_written_sets_read_back_exactly(spark, scratch):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    recs = Intake(spark, root).records
    summary = etl.write_batch_outputs(recs, scratch)
    acc, rej = jobs.read_batch_outputs(spark, scratch)
    tagged = with_batch(tag_reject_reasons(recs))
    assert rows_of(acc.select(*accepted_listings(tagged, keep=BATCH_KEYS).columns)) == \
        rows_of(accepted_listings(tagged, keep=BATCH_KEYS))
    assert rows_of(rej.select(*rejected_listings(tagged, keep=BATCH_KEYS).columns)) == \
        rows_of(rejected_listings(tagged, keep=BATCH_KEYS))
    total = summary.agg(F.sum("accepted_rows"), F.sum("rejected_rows")).first()
    assert (total[0], total[1]) == (acc.count(), rej.count())


def test_rerun_replaces_only_its_batches(spark, scratch):
    # Made-up records for the test.
    a = "s3://b/validated-files/pass/01022026/a.csv"
    c = "s3://b/validated-files/pass/02022026/c.csv"
    first = records(spark, [(a, "inn", None, None, "x", None, None, None, None, None),
                            (c, "inn", None, None, "x", None, None, None, None, None)])
    etl.write_batch_outputs(first, scratch)
    # The rerun of 01022026 has no rejects: its old rejects go, 02022026 is untouched.
    rerun = records(spark, [(a, "inn", None, None, "1", None, None, None, None, None)])
    etl.write_batch_outputs(rerun, scratch)
    acc, rej = jobs.read_batch_outputs(spark, scratch)
    assert sorted(r.batch_folder for r in rej.collect()) == ["02022026"]
    assert sorted(r.batch_folder for r in acc.collect()) == ["01022026"]
    # With on_empty='skip' an empty set keeps what an earlier run wrote.
    etl.write_batch_outputs(first, scratch)
    etl.write_batch_outputs(rerun, scratch, on_empty="skip")
    _, rej = jobs.read_batch_outputs(spark, scratch)
    assert sorted(r.batch_folder for r in rej.collect()) == ["01022026", "02022026"]


def test_manifest_cases(spark):
    # Made-up storage listing and requests for the test.
    objects = spark.createDataFrame(
        [(1, "b", "validated-files/pass/01022026/b.csv"), (2, "b", "validated-files/pass/01022026/c.csv"),
         (3, "b", "validated-files/pass/01022026/d.txt"), (4, "b", "validated-files/pass/01022026/c.csv"),
         (5, "b", "validated-files/pass/03022026/nested/e.csv")],
        "object_id long, bucket string, object_key string")
    requests = spark.createDataFrame(
        [(1, "b", "01022026", "validated-files/pass/", "a.csv, b.csv,,a.csv"),
         (2, "b", "01022026", "validated-files/pass/", ""),
         (3, "b", "03022026", "validated-files/pass/", "e.csv")],
        "request_id long, bucket string, date_folder string, validated_prefix string, files string")
    got = {r.request_id: tuple(r)[1:] for r in reconcile_manifest(requests, present_files(requests, objects)).collect()}
    assert got[1] == (2, 2, "a.csv", "c.csv", False)
    assert got[2] == (0, 2, "", "b.csv,c.csv", False)
    assert got[3] == (1, 0, "e.csv", "", True)


def test_etl_run_counts(spark, scratch, tables_root):
    out = jobs.etl_run(spark, tables_root, out_root=scratch).collect()
    for r in out:
        if r.status == "Failed":
            assert r.present_count == 0 and r.accepted_rows is None and r.error
        else:
            assert r.accepted_rows >= 0 and r.rejected_rows >= 0
    by_batch = {}
    t = Intake(spark, tables_root)
    for r in t.requests.join(spark.createDataFrame(out), "request_id").collect():
        by_batch.setdefault((r.bucket, r.date_folder), set()).add((r.accepted_rows, r.rejected_rows))
    assert all(len(v) == 1 for v in by_batch.values())


def test_etl_run_matches_python(spark, scratch, tables_root):
    from tests import brute
    got = {r.request_id: tuple(r)[1:] for r in jobs.etl_run(spark, tables_root, out_root=scratch).collect()}
    assert got == brute.etl_runs(tables_root)


def test_backfill_matches_python(spark, scratch, tables_root):
    import datetime
    from tests import brute
    lo, hi = datetime.date(2026, 2, 1), datetime.date(2026, 4, 30)
    got = {(r.bucket, r.batch_folder): tuple(r)[2:]
           for r in jobs.backfill_batches(spark, tables_root, lo, hi, out_root=scratch).collect()}
    assert got == brute.backfill(tables_root, lo, hi)


def per_file(spark, scratch, rows):
    """Rows of each set by file name and folder id, after a run over made-up records."""
    df = records(spark, [(f, "inn", None, None, limit, None, None, None, None, None) for f, limit in rows])
    etl.write_per_source_outputs(df, scratch)
    tagged = with_batch(tag_reject_reasons(df))
    sets = ((ACCEPTED, accepted_listings(tagged).schema), (REJECTED, rejected_listings(tagged).schema))
    return {name: sorted((r["source"], r["count"]) for r in
                         read_outputs(spark, f"{scratch}/{name}", schema, etl.PER_SOURCE_KEYS)
                         .groupBy("source", "file_id").count().collect()) for name, schema in sets}


def test_per_file_outputs_of_a_rerun_replace_both_sets(spark, scratch):
    a = "s3://b/validated-files/pass/01022026/a.csv"
    nested = "s3://b/validated-files/pass/01022026/more/a.csv"
    first = per_file(spark, scratch, [(a, "1"), (a, "x"), (nested, "2")])
    assert first == {ACCEPTED: [("a", 1), ("a", 1)], REJECTED: [("a", 1)]}
    again = per_file(spark, scratch, [(a, "1"), (a, "2")])
    assert again == {ACCEPTED: [("a", 1), ("a", 2)], REJECTED: []}


def test_per_file_outputs_read_back_exactly(spark, scratch):
    """Files of many rows are written in parts, and a rerun leaves nothing of what was there before."""
    recs = Intake(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd")).records
    tagged = with_batch(tag_reject_reasons(recs))
    counts = count_split(tagged, list(BATCH_KEYS))
    for rows, part_rows in ((tagged, 5), (tagged, 1_000_000), (tagged.filter(F.col(REASON).isNull()), 7)):
        found = gathered(rows, counts, scratch, BATCH_KEYS, part_rows)
        write_gathered(listing_sets(found, keep=(TARGET, "_end")), scratch, BATCH_KEYS)
        for written, want in zip(jobs.read_batch_outputs(spark, scratch), (accepted_listings(rows, keep=BATCH_KEYS), rejected_listings(rows, keep=BATCH_KEYS))):
            assert rows_of(written.select(*want.columns)) == rows_of(want)


def test_a_foreign_table_is_never_replaced(spark, scratch):
    spark.sql("CREATE TABLE foreign_listings (a INT) USING parquet")
    try:
        spark.sql("INSERT INTO foreign_listings VALUES (1)")
        schema = spark.range(1).schema
        with pytest.raises(ValueError):
            etl.register_output_tables(spark, scratch, schema, schema, ("foreign_listings", "own_rejects"))
        assert spark.table("foreign_listings").count() == 1
    finally:
        spark.sql("DROP TABLE foreign_listings")


def test_a_july_batch_is_selected_by_its_date(spark):
    row = [(1, "b", "input/02072026/a.csv")]
    objects = spark.createDataFrame(row, "object_id long, bucket string, object_key string")
    objects = objects.selectExpr("*", "10L AS size_bytes", "'e' AS etag", "timestamp_ntz'2026-07-02 01:00:00' AS uploaded_at", "CAST(NULL AS timestamp_ntz) AS noticed_at")
    assert select_batch_objects(objects, "2026-07-01", "2026-07-31").count() == 1
