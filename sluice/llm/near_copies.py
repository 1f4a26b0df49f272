"""Group documents whose sets of word shingles are nearly the same.

Texts with equal sets are one class from the start. For each class, many
universal hash functions take their minimum over the shingles. Classes that agree
in a whole band of minima meet, and those whose signatures, a byte for each
minimum, agree far too little part again. Chains of the rest make clusters. Links
are then confirmed on the full sets, block by block:

1. within blocks of a cluster that are small enough for one task;
2. between blocks, with the cluster's best linked document;
3. between blocks, for the documents that neither step joined to it.

So a huge group of near copies costs one comparison a document, and still no
link between different texts is lost: what the star leaves open is compared in
full. Links are returned as spanning edges, never as all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.operators.components import components
from sluice.llm.rolling import RangeHashes, mix, pieces
from sluice.session import saved

#: Minima in a band, and the chance that a link at the threshold shares no band.
BAND, MISSED = 5, 1e-6
#: Least share of minima that candidates have in common, standard errors allowed for that share, and how often a bucket is checked against a document of it.
ALIKE, ERRORS, CHECKS = 0.5, 5, 2
#: Documents of a cluster that one task compares with each other, and shingles they hold, about.
BLOCK, BLOCK_SHINGLES = 256, 1 << 22

_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
_SPACE = np.array([b == 32 or 9 <= b <= 13 for b in range(256)])


def shingles(texts: pa.Array, words: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Batch by batch: rows, the distinct shingle hashes of all of them by row, and how many each row has.

    Words are split at ASCII white space and A-Z are lower-cased. A text with
    fewer words is one shingle; one without words has none.
    """
    for piece in pieces(texts):
        data, n = _LOWER[piece.data], len(piece.row)
        word = ~_SPACE[data]
        edge = np.zeros(len(data) + 1, bool)
        edge[piece.start] = edge[piece.end] = True
        first = np.flatnonzero(word & (np.r_[True, ~word[:-1]] | edge[:-1]))
        last = np.flatnonzero(word & (np.r_[~word[1:], True] | edge[1:])) + 1
        hashes = RangeHashes(data).of(first, last)
        row = np.searchsorted(piece.end, first, "right")
        count = np.bincount(row, minlength=n)
        begin = np.cumsum(count) - count
        # A shingle starts at every word that has enough words after it, and at the first word of a short text.
        place = np.arange(len(first)) - begin[row]
        starts = np.flatnonzero((place == 0) | (place + words <= count[row]))
        value = np.zeros(len(starts), np.uint64)
        for i in range(words):
            at = starts + i
            there = place[starts] + i < count[row[starts]]
            value[there] = mix(value[there] * np.uint64(3) + hashes[at[there]])
        row = row[starts]
        order = np.lexsort((value, row))
        row, value = row[order], value[order]
        new = np.ones(len(row), bool)
        new[1:] = (row[1:] != row[:-1]) | (value[1:] != value[:-1])
        yield piece.row, value[new], np.bincount(row[new], minlength=n)


def _signatures(words: int, bands: int):
    draw = np.random.default_rng(7)
    factors = draw.integers(0, 1 << 63, bands * BAND, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    terms = draw.integers(0, 1 << 63, bands * BAND, dtype=np.uint64)

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            for rows, values, count in shingles(batch.column(1), words):
                some = count > 0
                begin = (np.cumsum(count) - count)[some]
                band = np.zeros((len(rows), bands), np.uint64)
                signature = np.zeros((len(rows), bands * BAND), np.uint8)
                total, crossed = np.zeros((2, len(rows)), np.uint64)
                if len(values):
                    for i, (factor, term) in enumerate(zip(factors, terms)):
                        least = np.minimum.reduceat(values * factor + term, begin)
                        signature[some, i] = mix(least) >> np.uint64(56)
                        band[some, i // BAND] = mix(band[some, i // BAND] + least + np.uint64(i // BAND))
                    total[some] = np.add.reduceat(values, begin)
                    crossed[some] = np.bitwise_xor.reduceat(mix(values), begin)
                lists = pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * bands, band.ravel().view(np.int64))
                yield pa.RecordBatch.from_arrays([ids.take(pa.array(rows)), pa.array(count), pa.array(total.view(np.int64)), pa.array(crossed.view(np.int64)), lists, pa.array([row.tobytes() for row in signature], pa.binary())], names=["id", "n", "total", "crossed", "bands", "signature"])
    return of_batches


def _agreement(left: pa.Array, right: pa.Array) -> pa.Array:
    """Share of minima that two signatures have in common."""
    return pa.array([float(np.mean(np.frombuffer(a.as_buffer(), np.uint8) == np.frombuffer(b.as_buffer(), np.uint8))) for a, b in zip(left, right)], pa.float64())


def _candidates(spread: DataFrame, signatures: DataFrame, minima: int, percent: int) -> DataFrame:
    """Edges (node, other) that keep linked documents connected, from (id, band) and (id, signature).

    The smallest document of each bucket checks the others. Signatures obey the
    triangle inequality: of two linked documents, either both are like that one,
    or both differ from it enough to stay for the next check. So no link is lost
    unless its own share of equal minima is off by more than the errors allowed
    for, about one in a million. What all checks leave in a bucket stays together.
    """
    alike = percent / 100
    apart = 1 - alike + ERRORS * (alike * (1 - alike) / minima) ** 0.5
    least = max(0.0, min(ALIKE, 1 - apart))
    found = spread.select(F.col("id").alias("node"), F.col("id").alias("other")).limit(0)
    for check in range(CHECKS + 1):
        buckets = saved(spread.groupBy("band").agg(F.min("id").alias("other"), F.max("id").alias("most")).filter("other < most").select("band", "other"), "buckets")
        if buckets.isEmpty():
            break
        met = spread.join(buckets, "band").filter("id != other")
        pairs = met.select("id", "other").distinct()
        if check == CHECKS:
            return found.unionByName(pairs.withColumnRenamed("id", "node"))
        others = signatures.toDF("other", "of_other")
        agreement = F.arrow_udf(_agreement, "double")("signature", "of_other")
        checked = saved(saved(pairs.join(signatures, "id"), "pairs").join(others, "other").select("id", "other", agreement.alias("agreement")), "agreements")
        found = found.unionByName(checked.filter(F.col("agreement") >= least).select(F.col("id").alias("node"), "other"))
        spread = saved(met.join(checked.filter(F.col("agreement") < least + apart), ["id", "other"], "left_semi").select("id", "band"), "unchecked")
    return found


def _sets(words: int):
    def of_column(texts: pa.Array) -> pa.Array:
        parts = list(shingles(texts, words))
        ends = np.cumsum(np.concatenate([[0], *(count for _, _, count in parts)])).astype(np.int32)
        return pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, np.int64), *(values.view(np.int64) for _, values, _ in parts)]))
    return of_column


def _linked(left: list[np.ndarray], right: list[np.ndarray], percent: int) -> np.ndarray:
    """Which sets of two lists are similar enough, as a matrix; computed exactly."""
    common = np.intersect1d(np.concatenate(left), np.concatenate(right))
    shared = np.zeros((len(left), len(right)), np.int64)
    sides = []
    for sets in (left, right):
        owner, values = np.repeat(np.arange(len(sets)), [len(s) for s in sets]), np.concatenate(sets)
        at = np.searchsorted(common, values)
        known = at < len(common)
        known[known] = common[at[known]] == values[known]
        order = np.argsort(at[known], kind="stable")
        sides.append((owner[known][order], at[known][order]))
    for low in range(0, len(common), 8192):
        marks = []
        for (owner, at), sets in zip(sides, (left, right)):
            part = slice(*np.searchsorted(at, [low, low + 8192]))
            mark = np.zeros((len(sets), min(8192, len(common) - low)), np.float32)
            mark[owner[part], at[part] - low] = 1
            marks.append(mark)
        shared += (marks[0] @ marks[1].T).astype(np.int64)
    sizes = np.array([len(s) for s in left])[:, None] + np.array([len(s) for s in right])
    return 100 * shared >= percent * (sizes - shared)


def _arrays(column) -> list[np.ndarray]:
    return [x.values.to_numpy() for x in column.combine_chunks()]


_EDGES = "node long, other long, links long"
_NONE = np.iinfo(np.int64).max


def _edges(node, other, links) -> pa.Table:
    return pa.table({"node": pa.array(node, pa.int64()), "other": pa.array(other, pa.int64()), "links": pa.array(links, pa.int64())})


def _within(percent: int):
    """Join each document of a block to the smallest it reaches there, and count its links."""
    def of_block(block: pa.Table) -> pa.Table:
        ids = block["id"].to_numpy()
        linked = _linked(sets := _arrays(block["shingles"]), sets, percent)
        return _edges(ids, _reached(linked, ids), linked.sum(axis=1))
    return of_block


def _reached(linked: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The smallest id that each row reaches over rows and columns."""
    reach, before = ids, None
    while before is None or (reach != before).any():
        before = reach
        columns = np.where(linked, reach[:, None], _NONE).min(axis=0)
        reach = np.minimum(reach, np.where(linked, columns, _NONE).min(axis=1))
    return reach


def _across(percent: int):
    """Join documents of two blocks that are linked, directly or over others of the two, to the smallest of the first block."""
    def of_blocks(left: pa.Table, right: pa.Table) -> pa.Table:
        if not len(left) or not len(right):
            return _edges([], [], [])
        linked = _linked(_arrays(left["shingles"]), _arrays(right["shingles"]), percent)
        reach = _reached(linked, left["id"].to_numpy())
        over = np.where(linked, reach[:, None], _NONE).min(axis=0)
        node = np.concatenate([left["id"].to_numpy(), right["id"].to_numpy()[over < _NONE]])
        return _edges(node, np.concatenate([reach, over[over < _NONE]]), np.ones(len(node), int))
    return of_blocks


def _confirmed(candidates: DataFrame, percent: int) -> DataFrame:
    """Spanning edges of all links inside clusters, from (root, block, blocks, id, shingles)."""
    inside = saved(candidates.groupBy("root", "block").applyInArrow(_within(percent), _EDGES), "links_inside")
    large = candidates.filter("blocks > 1")
    middle = large.select("root", "id").join(inside.select(F.col("node").alias("id"), "links"), "id").groupBy("root").agg(F.max_by("id", F.struct("links", -F.col("id"))).alias("id"))
    middle = saved(large.join(middle, ["root", "id"], "left_semi"), "middles")
    everywhere = middle.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    stars = saved(large.groupBy("root", "block").cogroup(everywhere.groupBy("root", "block")).applyInArrow(_across(percent), _EDGES), "links_to_middles")
    found = inside.unionByName(stars).select("node", "other")
    if middle.isEmpty():
        return found
    # What the middle doesn't reach is compared with every block.
    reached = components(found)
    labels = large.select("root", "block", "blocks", "id").join(reached.withColumnsRenamed({"node": "id", "root": "part"}), "id", "left").withColumn("part", F.coalesce("part", "id"))
    centre = labels.join(middle.select("id"), "id", "left_semi").select("root", F.col("part").alias("centre"))
    rest = saved(labels.join(centre, "root").filter("part != centre").select("id", "root"), "links_open")
    if rest.isEmpty():
        return found
    pieces_ = rest.groupBy("root").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("slices"))
    left = large.join(rest.select("id"), "id", "left_semi").join(pieces_, "root").withColumn("slice", F.pmod(F.xxhash64("id", F.lit(1)), F.col("slices")).cast("int")).drop("slices")
    left = left.drop("block").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    right = large.join(pieces_, "root").withColumn("slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1))).drop("slices")
    left, right = left.toDF(*left.columns), right.toDF(*right.columns)
    keys = ["root", "block", "slice"]
    return found.unionByName(saved(left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(_across(percent), _EDGES), "links_across").select("node", "other"))


def near_copies(documents: DataFrame, words: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Components of documents whose shingle sets have at least `percent` % of their union in common.

    Returns one row per input row: the id, n_shingles (size of its set),
    component_id (the smallest id reachable by links, itself included) and kept
    (whether the two are equal, so one document of each component stays).

    Ids are integers; rows that repeat an id count as one document, and a row
    without an id is linked with nothing and kept. Null texts and texts without
    words have empty sets and no links. Texts are read whole. Other columns are
    not read. An empty table gives no rows.
    """
    bands = ceil(log(MISSED) / log(1 - (percent / 100) ** BAND))
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    marks = saved(texts.mapInArrow(_signatures(words, bands), "id long, n long, total long, crossed long, bands array<long>, signature binary"), "signatures")
    known = marks.filter("n > 0 and id is not null")
    same_set = ["total", "crossed", "n"]
    classes = saved(known.groupBy(*same_set).agg(F.min("id").alias("id")), "classes")
    different = known.join(classes, [*same_set, "id"], "left_semi")
    spread = different.select("id", F.explode("bands").alias("band"))
    clusters = components(_candidates(spread, different.select("id", "signature"), bands * BAND, percent))
    clusters = saved(clusters.select("root", F.col("node").alias("id")).join(known.select("id", "n").distinct(), "id"), "clusters")
    blocks = clusters.groupBy("root").agg(F.ceil(F.greatest(F.count("*") / BLOCK, F.sum("n") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    placed = clusters.join(blocks, "root").select("root", "blocks", "id", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int").alias("block"))
    sets = F.arrow_udf(_sets(words), "array<long>")
    candidates = saved(placed.hint("merge").join(texts, "id").select("root", "block", "blocks", "id", sets("text").alias("shingles")), "candidates")
    roots = components(_confirmed(candidates, percent)).select(F.col("node").alias("least"), "root")
    found = marks.join(classes.withColumnRenamed("id", "least"), same_set, "left").join(roots, "least", "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("root", "least", "id"))
    return found.select(F.col("id").alias(id_column), F.col("n").alias("n_shingles"), component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))
