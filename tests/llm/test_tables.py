"""Mixing, search, vector links and training order against plain versions."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from sluice.llm import mixing, near_vectors, search, training_order
from tests.llm import brute


def test_targets_are_shared_by_weight_under_their_caps(spark):
    sources = spark.createDataFrame([("a", 10, 1), ("b", 10, 2), ("c", 980, 3), ("d", 0, 1), (None, 100, 2)], "source string, words long, weight int")
    got = {r.source: r.target for r in mixing.capped_targets(sources).collect()}
    assert got["a"] == got["b"] == 30 and got["d"] == 0 and got[None] == 300 and abs(got["c"] - 740) < 1e-9


def test_mix_comes_near_its_targets(spark):
    draw = random.Random(5)
    texts = [(i, "w " * int(draw.lognormvariate(3, 1)), draw.choice(["a", "a", "a", "b", "c", None])) for i in range(3000)]
    texts += [(3000, None, "a"), (3001, "", None), (3002, "w " * 50, "c")] + [(4000 + i, "same text", "b") for i in range(300)]
    documents = mixing.sized(spark.createDataFrame(texts, "doc_id long, text string, source string"))
    sources = mixing.cyclic_weights(documents.groupBy("source").agg(F.sum("size").alias("words")))
    mixed = mixing.mix(documents, mixing.capped_targets(sources))
    first = sorted((r.id, r.copies) for r in mixed.collect())
    assert len(first) == len(texts) and first == sorted((r.id, r.copies) for r in mixed.collect())
    taken = mixed.groupBy("source").agg(F.sum(F.col("copies") * F.col("size")).alias("taken"), F.first("target").alias("target"), F.max("size").alias("most"), F.max("copies").alias("copies")).collect()
    assert all(abs(r.taken - r.target) <= r.most and r.copies <= 3 for r in taken)


def test_short_documents_make_up_for_long_ones(spark):
    sizes = [997, 811, 640, 402] + [7] * 30 + [2] * 20
    wanted = {"a": 1200.0, "b": 2000.0, "c": 2333.0, "d": 4500.0, None: 4833.0}
    documents = spark.createDataFrame([(i, source, n) for source in wanted for i, n in enumerate(sizes)], "id long, source string, size long")
    targets = spark.createDataFrame([(source, sum(sizes), target) for source, target in wanted.items()], "source string, words long, target double")
    taken = {source: 0 for source in wanted}
    for r in mixing.mix(documents, targets).collect():
        assert 0 <= r.copies <= 3
        taken[r.source] += r.copies * r.size
    assert all(abs(taken[source] - target) < 2 for source, target in wanted.items())


def test_documents_without_words_stay_spread_over_tasks(spark):
    documents = spark.range(0, 1000, 1, 4).select("id", F.lit("a").alias("source"), F.when(F.col("id") % 2 == 0, 0).otherwise(5).cast("long").alias("size"))
    targets = spark.range(1).select(F.lit("a").alias("source"), F.lit(2500).cast("long").alias("words"), F.lit(3000.0).cast("double").alias("target"))
    empty = mixing.mix(documents, targets).filter("size = 0").select("copies", F.spark_partition_id().alias("task")).collect()
    assert len(empty) == 500 and {r.copies for r in empty} == {0} and len({r.task for r in empty}) > 1


def test_search_matches_all_scores(spark, monkeypatch):
    monkeypatch.setattr(search, "QUERIES", 5)
    monkeypatch.setattr(search, "ROWS", 40)
    monkeypatch.setattr(search, "STEP", 7)
    draw = np.random.default_rng(1)
    vectors = draw.integers(-3, 4, (150, 6))  # few values, so many ties
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + [(150, None)], "id long, vector array<long>")
    for k in (4, 200):
        got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in search.top_k(rows, rows.filter("id % 10 = 0"), k).collect()}
        want = {}
        for q in range(0, 150, 10):
            scores = vectors @ vectors[q]
            best = [j for j in np.lexsort((np.arange(150), -scores)) if j != q][:k]
            want |= {(q, n + 1): (j, scores[j]) for n, j in enumerate(best)}
        assert got == want


def test_blocks_return_at_most_k_rows_of_equal_vectors():
    table = lambda n, **more: pa.table({"id": np.arange(n), "vector": [[1, 2, 3, 4]] * n} | more)
    for first in (True, False):
        found = search._meet(3, first)(table(2, cutoff=[30.0] * 2), table(5000))
        assert len(found) == 6 and set(found["score"].to_pylist()) == {30}
    assert found["vec_id"].to_pylist() == [1, 2, 3, 0, 2, 3]


def test_vector_links_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "BLOCK", 30)
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(12, 8))
    rows = [(i, (centres[i % 12] * draw.uniform(0.5, 2) + draw.normal(size=8) * 0.12).tolist(), int(i % 2)) for i in range(300)]
    rows += [(300 + i, rows[7][1], 1) for i in range(5)] + [(400, None, 1), (401, [0.0] * 8, 1), (402, rows[7][1], None), (403, [float("nan")] * 8, 0), (404, [None] * 8, 0)]
    units = {i: brute.unit(v) for i, v, _ in rows}
    labels = {i: label for i, _, label in rows}
    linked = lambda a, b: a != b and labels[a] is not None and labels[a] == labels[b] and units[a] is not None and units[b] is not None and units[a] @ units[b] >= 0.98
    roots = brute.groups(list(units), linked)
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    assert got == {i: (sum(linked(i, j) for j in units), roots[i]) for i in units}
    assert any(n > 5 for n, _ in got.values())


def test_a_block_meets_itself_in_any_order():
    draw = np.random.default_rng(6)
    vectors = draw.normal(size=(4, 8))[np.arange(40) % 4] + draw.normal(size=(40, 8)) * 0.1
    left = pa.table({"block": ["0/0"] * 40, "id": np.arange(40), "copies": np.arange(40) % 3 + 1, "vector": vectors.tolist()})
    join = near_vectors._join(0.98)
    assert join(left, left.take(draw.permutation(40))) == join(left, left)


def test_every_number_gets_one_slot():
    for n in (1, 2, 3, 64, 1000):
        assert sorted(training_order.permuted(np.arange(n), n, 5)) == list(range(n))


def test_shards_hold_every_token_at_its_place(spark, scratch):
    texts = [None, "", "a short text", "word " * 300, "é" * 90]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    index = training_order.write_training_order(documents, folder=f"file:{scratch}", length=16, per_shard=7).collect()
    shards = {r.shard: np.fromfile(os.path.join(scratch, f"{r.shard:08d}.bin"), np.uint16) for r in index}
    assert sorted(r.slot for r in index) == list(range(len(index))) and sum(map(len, shards.values())) == 16 * len(index)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        encoding = training_order._encoding(file.read())
    found = sorted(tuple(shards[r.shard][r.offset // 2:][:16]) for r in index)
    stream = [t for text in texts for t in [*encoding.encode_ordinary(text or ""), encoding.n_vocab]]
    stream += [encoding.n_vocab] * (-len(stream) % 16)
    assert found == sorted(tuple(stream[i:i + 16]) for i in range(0, len(stream), 16))
