"""Approximate results within their stated bounds; linkage, snapshot and classifier checks."""

from __future__ import annotations

import math
import os
from collections import defaultdict

from pyspark.sql import functions as F

from sluice import jobs
from sluice.operators import linkage, snapshot
from sluice.operators.approx import approx_top_names
from sluice.operators.classify import classifier_features, fit_type_model, predict_types
from sluice.operators.reports import with_batch
from sluice.operators.rules import tag_reject_reasons
from sluice.functions.text import clean_name
from sluice.sources.tables import Intake


def test_approx_column_profile_within_5_percent(spark, tables_root):
    exact = {r.column_name: r for r in jobs.column_profile(spark, tables_root).collect()}
    for r in jobs.approx_column_profile(spark, tables_root).collect():
        e = exact[r.column_name]
        assert (r.rows, r.nulls) == (e.rows, e.nulls)
        assert abs(r.est_distinct - e.distinct_values) <= 0.05 * max(e.distinct_values, 1)


def test_approx_distinct_addresses(spark, tables_root):
    recs = with_batch(tag_reject_reasons(Intake(spark, tables_root).records)).filter(F.col("Reject_Reason").isNull())
    addr = F.coalesce(F.col("address"), clean_name(F.col("name")))
    exact = {(r.bucket, r.batch_folder): r.n for r in
             recs.groupBy("bucket", "batch_folder").agg(F.count_distinct(addr).alias("n")).collect()}
    for r in jobs.approx_distinct_addresses(spark, tables_root).collect():
        n = exact[(r.bucket, r.batch_folder)]
        tol = 0.02 if n < 1000 else 0.05
        assert abs(r.est_distinct - n) <= tol * max(n, 1)


def test_approx_limit_quantiles_ranks(spark, tables_root):
    from sluice.functions.numbers import digits_to_int
    recs = tag_reject_reasons(Intake(spark, tables_root).records).filter(F.col("Reject_Reason").isNull())
    recs = recs.select(F.coalesce("listing_type", F.lit("Default Value - B&B")).alias("t"),
                       digits_to_int(F.col("guest_limit"), 0).alias("g"))
    values = defaultdict(list)
    for r in recs.collect():
        if r.g is not None:
            values[r.t].append(r.g)
    for r in jobs.approx_limit_quantiles(spark, tables_root).collect():
        vs = sorted(values[r.type_out])
        n = len(vs)
        for q, got in ((50, r.guest_p50), (90, r.guest_p90)):
            target = math.ceil(q / 100 * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == got]
            assert ranks and min(ranks) - 0.01 * n <= target <= max(ranks) + 0.01 * n


def test_approx_top_names_bounds(spark, tables_root):
    names = Intake(spark, tables_root).records.select(clean_name(F.col("name")).alias("n"))
    counts = {r.n: r.c for r in names.filter("n IS NOT NULL AND n <> ''").groupBy("n").agg(F.count("*").alias("c")).collect()}
    total = sum(counts.values())
    got = {r.name: r.est_rows for r in approx_top_names(Intake(spark, tables_root).records).collect()}
    for name, c in counts.items():
        if c >= 0.01 * total:
            assert name in got
        if c < 0.009 * total:
            assert name not in got
    for name, est in got.items():
        assert abs(est - counts[name]) <= 0.001 * total


def union_find_groups(recs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    files_by_record = defaultdict(set)
    for r in recs:
        files_by_record[tuple(r[1:])].add(r[0])
    for files in files_by_record.values():
        files = sorted(files)
        for f in files[1:]:
            parent[find(f)] = find(files[0])
    groups = defaultdict(list)
    for f in {r[0] for r in recs}:
        groups[find(f)].append(f)
    return {f: (min(g), len(g)) for g in groups.values() if len(g) > 1 for f in g}


def test_resubmission_groups_match_union_find(spark, tables_root):
    recs = Intake(spark, tables_root).records
    want = union_find_groups([tuple(r) for r in recs.collect()])
    got = {r.source_file: (r.group_id, r.group_size) for r in linkage.resubmission_groups(recs).collect()}
    assert got == want


def test_snapshot_fold_equals_one_shot(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    rows = snapshot.snapshot_rows(Intake(spark, root).records)
    batches = sorted(r[0] for r in rows.select("batch_date").distinct().collect())
    current = rows.limit(0)
    for d in batches:
        current = snapshot.merge_snapshot(current, rows.filter(F.col("batch_date") == d)).checkpoint()
    one_shot = snapshot.listing_snapshot(Intake(spark, root).records)
    assert sorted(map(tuple, current.collect()), key=repr) == sorted(map(tuple, one_shot.collect()), key=repr)


def test_type_classifier_beats_chance_on_held_out_rows(spark):
    """Listing types in the intake tables are nearly independent of names, addresses and limits,
    so held-out accuracy is compared with guessing uniformly among the types seen."""
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    feats = classifier_features(Intake(spark, root).records).filter(F.col("label_text").isNotNull())
    train, test = feats.randomSplit([0.8, 0.2], seed=7)
    model = fit_type_model(train)
    pred = predict_types(model, test)
    acc = pred.filter(F.col("predicted_type") == F.col("label_text")).count() / max(pred.count(), 1)
    classes = test.select("label_text").distinct().count()
    assert acc > 1.0 / classes


RECORD = ("source_file string, name string, address string, listing_type string, bedroom_limit string, "
          "guest_limit string, expiration_date string, location string, grid_x string, grid_y string")


def record(source, name, address=None):
    return (source, name, address, None, None, "2", None, None, None, None)


def test_a_chain_of_300_files_is_one_group(spark):
    # Made-up records: each file shares one with the file before it.
    files = [f"s3://b/validated-files/pass/01022026/{i:03}.csv" for i in range(300)]
    rows = [record(f, f"inn {j}") for i, f in enumerate(files) for j in (i, i + 1)]
    got = linkage.resubmission_groups(spark.createDataFrame(rows, RECORD)).collect()
    assert {(r.group_id, r.group_size) for r in got} == {(files[0], 300)} and len(got) == 300


def test_listings_without_a_usable_name_are_kept(spark):
    # Made-up records: no name, a name of digits, and the same listing in two spellings.
    day = "s3://b/validated-files/pass/{}022026/a.csv".format
    rows = [record(day("01"), None, "5 Elm St"), record(day("01"), "24", "6 Elm St"),
            record(day("01"), "Sea Inn", "07 Elm St"), record(day("02"), "3 sea  inn", "7 elm st.")]
    records = spark.createDataFrame(rows, RECORD)
    current = {r.address_key: r.source_file for r in snapshot.listing_snapshot(records).collect()}
    assert current == {"5 elm st": day("01"), "6 elm st": day("01"), "7 elm st": day("02")}
    entities = {r.Address: (r.entity_id, r.entity_rows) for r in linkage.listing_entity_resolution(records).collect()}
    assert len({e for e, _ in entities.values()}) == 3
    assert entities["07 Elm St"] == entities["7 elm st."] and entities["07 Elm St"][1] == 2
