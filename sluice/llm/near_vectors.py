"""Find all pairs of near-duplicate vectors, as components and numbers of links.

Scaled to length one, two vectors have a cosine of at least c exactly if they lie
within sqrt(2 - 2c) of each other. Vectors of a label are dealt into blocks around
centres; two blocks meet only if their covering radii leave room for a pair. Where
they meet, each block is a cover tree, nested levels of balls with halving radii,
and both trees are walked down together: a pair of balls goes on only if its
centres are no further apart than the radii and the threshold allow. Where balls
hold few points or few pairs drop out, going on would cost more than one matrix
product, which then finds the candidates. All are decided by their cosine in double
precision. Each two blocks meet once, and only with those vectors that lie within the
threshold of the plane between their centres.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.operators.components import components
from sluice.llm.search import usable
from sluice.session import saved

#: Different vectors in a block, about, and the most centres per label.
BLOCK, CENTRES = 1024, 256
_SLACK = 1e-6
#: A level of a tree has at most one ball for so many points, and testing a pair by itself costs as much as so many in a matrix product.
_FEW, _SINGLE = 8, 50
_NONE = np.iinfo(np.int64).max


def _matrix(column) -> np.ndarray:
    column = column.combine_chunks()
    return column.flatten().to_numpy().reshape(len(column), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]


def _distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0, 2 - 2 * (points @ centres.T)))


class CoverTree:
    """Levels of balls, widest first: of each, the centre's row, how far its points reach, and its parent."""

    def __init__(self, points: np.ndarray, least: float):
        self.points = points
        home, width = np.zeros(len(points), int), 1.0
        self.centre, self.reach, self.parent = [np.zeros(1, int)], [_distances(points, points[:1]).max(axis=0)], [np.zeros(1, int)]
        while width > least / 2:
            centres, parents, new_home, reach = [], [], np.zeros(len(points), int), []
            most = max(len(self.centre[-1]), len(points) // _FEW)
            order = np.argsort(home, kind="stable")
            for ball, rows in enumerate(np.split(order, np.flatnonzero(np.diff(home[order])) + 1)):
                while len(rows) and len(centres) <= most:
                    # The first point left covers all within the width; the rest go on.
                    away = _distances(self.points[rows], self.points[rows[:1]])[:, 0]
                    near = away <= width
                    near[0] = True
                    new_home[rows[near]] = len(centres)
                    centres.append(rows[0])
                    parents.append(ball)
                    reach.append(away[near].max())
                    rows = rows[~near]
            width /= 2
            if len(centres) > most:  # too many balls to be of use: this level repeats the one above
                centres, parents, reach = self.centre[-1], np.arange(len(self.centre[-1])), self.reach[-1]
            else:
                home = new_home
            for level, values in ((self.centre, centres), (self.reach, reach), (self.parent, parents)):
                level.append(np.array(values))
        self.centre.append(np.arange(len(points)))
        self.reach.append(np.zeros(len(points)))
        self.parent.append(home)

    def children(self, level: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Balls of the next level by parent, and where each parent's begin and how many there are."""
        parent = self.parent[level + 1]
        count = np.bincount(parent, minlength=len(self.centre[level]))
        return np.argsort(parent, kind="stable"), np.cumsum(count) - count, count


def close_pairs(left: CoverTree, right: CoverTree, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows of the two trees that may lie within the threshold, by a walk down both trees at once."""
    i, j = np.zeros(1, int), np.zeros(1, int)
    worth = len(left.points) * len(right.points) // _SINGLE
    for level in range(len(left.centre)):
        kept = []
        for part in np.array_split(np.arange(len(i)), len(i) // 65_536 + 1):
            a, b = left.centre[level][i[part]], right.centre[level][j[part]]
            away = np.sqrt(np.maximum(0, 2 - 2 * np.einsum("ij,ij->i", left.points[a], right.points[b])))
            kept.append(part[away <= left.reach[level][i[part]] + right.reach[level][j[part]] + threshold + _SLACK])
        kept = np.concatenate(kept)
        i, j = i[kept], j[kept]
        if level + 1 < len(left.centre):
            (own, begin, count), (other, other_begin, other_count) = left.children(level), right.children(level)
            pairs = count[i] * other_count[j]
            if pairs.sum() > worth:
                least = 1 - (threshold + _SLACK) ** 2 / 2
                parts = range(0, len(left.points), BLOCK)
                found = [np.nonzero(left.points[k:k + BLOCK] @ right.points.T >= least) for k in parts]
                return np.concatenate([a + k for k, (a, _) in zip(parts, found)]), np.concatenate([b for _, b in found])
            place = np.arange(pairs.sum()) - np.repeat(np.cumsum(pairs) - pairs, pairs)
            width = np.repeat(other_count[j], pairs)
            i, j = own[np.repeat(begin[i], pairs) + place // width], other[np.repeat(other_begin[j], pairs) + place % width]
    return i, j


_LINKS = "node long, other long, links long"


def _join(cosine: float):
    threshold = float(np.sqrt(2 - 2 * cosine))

    def of_blocks(left: pa.Table, right: pa.Table) -> pa.Table:
        one, other = left["id"].to_numpy(), right["id"].to_numpy()
        links = reach = np.zeros(0, np.int64)
        if len(one) and len(other):
            same = left["block"][0] == right["block"][0]
            if same:  # Both tables hold the same vectors, but not always in the same order.
                right, other = left, one
            a = CoverTree(_unit(_matrix(left["vector"])), threshold)
            b = a if same else CoverTree(_unit(_matrix(right["vector"])), threshold)
            i, j = close_pairs(a, b, threshold)
            sure = np.einsum("ij,ij->i", a.points[i], b.points[j]) >= cosine
            sure &= one[i] != other[j]
            i, j = i[sure], j[sure]
            # Count every link, but pass on only one edge for each vector: to the smallest it reaches here.
            links = np.bincount(i, right["copies"].to_numpy()[j], len(one)).astype(np.int64)
            back_links = np.zeros(len(other), np.int64) if same else np.bincount(j, left["copies"].to_numpy()[i], len(other)).astype(np.int64)
            reach, before = one.copy(), None
            back = np.zeros(0, np.int64)
            while before is None or (reach != before).any():
                before, back = reach.copy(), np.full(len(other), _NONE)
                np.minimum.at(back, j, reach[i])
                np.minimum.at(reach, i, back[j])
            met = back < _NONE
            return pa.table({"node": np.concatenate([one, other[met]]), "other": np.concatenate([reach, back[met]]), "links": np.concatenate([links, back_links[met]])})
        return pa.table({"node": reach, "other": reach, "links": links})
    return of_blocks


def _nearest_centre(centres: dict[int, np.ndarray], threshold: float):
    """Of each vector, the cell of its nearest centre, how far that is, and the other cells that may hold a vector within the threshold."""
    def of_columns(labels: pa.Array, vectors: pa.Array) -> pa.Array:
        points, label = _unit(_matrix(pa.chunked_array([vectors]))), labels.to_numpy(zero_copy_only=False)
        cell, away, near = np.zeros(len(points), np.int32), np.zeros(len(points)), [None] * len(points)
        for one in np.unique(label):
            rows = np.flatnonzero(label == one)
            distance = _distances(points[rows], centres[one])
            cell[rows], away[rows] = distance.argmin(axis=1), distance.min(axis=1)
            # Those vectors lie beyond the plane between the two centres, so this one has to lie close to it.
            apart = _distances(centres[one], centres[one])[cell[rows]]
            close = distance ** 2 - away[rows, None] ** 2 <= 2 * threshold * apart + _SLACK
            for row, cells in zip(rows, close):
                near[row] = np.flatnonzero(cells)
        return pa.StructArray.from_arrays([pa.array(cell), pa.array(away), pa.array(near, pa.list_(pa.int32()))], ["cell", "away", "near"])
    return of_columns


def near_vectors(vectors: DataFrame, cosine: float = 0.98, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label") -> DataFrame:
    """Link vectors of one label whose cosine is at least `cosine`.

    Returns one row per input row: the id, n_links (other vectors linked
    directly), component_id (the smallest id reachable by links, itself included)
    and kept (whether the two are equal). A vector links with nothing if it or its
    label is null, if it is zero, or if it holds a null or a number that isn't
    finite. Ids are integers without repeats; vectors have equal lengths. Equal
    vectors are compared once and counted as often as they occur.

    The centres come from a sample of at most about CENTRES vectors per label;
    they only place the vectors, so results do not depend on them.
    """
    vector: Column = F.transform(vector_column, lambda x: x.cast("double"))
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(label_column).alias("label"), vector.alias("vector"))
    sound = rows.filter(usable("vector") & F.exists("vector", lambda x: x != 0) & F.col("label").isNotNull() & F.col("id").isNotNull())
    sound = sound.withColumn("key", F.sha2(F.array_join(F.col("vector").cast("array<string>"), ","), 256))
    different = saved(sound.groupBy("label", "key").agg(F.min("id").alias("id"), F.count("*").alias("copies")).join(sound.select("id", "vector"), "id"), "different_vectors")
    counts = {r["label"]: r["count"] for r in different.groupBy("label").count().collect()}
    wanted = {label: min(CENTRES, -(-n // BLOCK)) for label, n in counts.items()}
    share = F.create_map(*(F.lit(x) for label, n in counts.items() for x in (label, 4.0 * wanted[label] / n))) if counts else F.create_map(F.lit(0), F.lit(0.0))
    sample = different.filter(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < share[F.col("label")] * (1 << 20)).orderBy(F.xxhash64("id")).select("label", "vector").collect()
    centres: dict[int, np.ndarray] = {}
    for label, n in wanted.items():
        chosen = [r["vector"] for r in sample if r["label"] == label][:n]
        centres[label] = _unit(np.array(chosen)) if chosen else np.eye(1, len(different.first()["vector"]))
    threshold = float(np.sqrt(2 - 2 * cosine))
    place = F.arrow_udf(_nearest_centre(centres, threshold), "cell int, away double, near array<int>")
    placed = saved(different.withColumn("at", place("label", "vector")).select("label", "id", "copies", "vector", "at.*"), "placed")
    # A cell with many vectors is split into blocks, which have their own radii.
    cells = placed.groupBy("label", "cell").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("id", F.lit(5)), F.col("parts")).cast("int")
    blocked = saved(placed.join(cells, ["label", "cell"]).withColumn("block", F.concat_ws("/", "cell", part)), "blocks")
    radii = saved(blocked.groupBy("label", "cell", "block").agg(F.max("away").alias("radius")), "radii")
    gaps = [(label, i, j, float(d)) for label, c in centres.items() for i, row in enumerate(_distances(c, c)) for j, d in enumerate(row)]
    gaps = vectors.sparkSession.createDataFrame(gaps, f"label {dict(different.dtypes)['label']}, cell int, cell2 int, gap double")
    pairs = radii.join(gaps, ["label", "cell"]).join(radii.toDF("label", "cell2", "block2", "radius2"), ["label", "cell2"])
    meet = (F.col("gap") <= F.col("radius") + F.col("radius2") + threshold + _SLACK) & (F.col("block") <= F.col("block2"))
    pairs = saved(pairs.filter(meet).select("label", "cell", "block", "cell2", "block2"), "pairs")
    columns = ["label", "block", "block2", "id", "copies", "vector"]
    blocked = blocked.withColumnRenamed("cell", "own")
    left = blocked.join(pairs, ["label", "block"]).filter(F.array_contains("near", F.col("cell2"))).select(columns)
    right = blocked.withColumnRenamed("block", "block2").join(pairs, ["label", "block2"]).filter(F.array_contains("near", F.col("cell")))
    right = right.select("label", F.col("block").alias("first"), F.col("block2").alias("block"), "id", "copies", "vector")
    left, right = left.toDF(*left.columns), right.toDF(*right.columns)
    met = left.groupBy("label", "block", "block2").cogroup(right.groupBy("label", "first", "block")).applyInArrow(_join(cosine), _LINKS)
    met = saved(met, "vector_links")
    links = met.groupBy(F.col("node").alias("least")).agg(F.sum("links").alias("links"))
    roots = components(met.select("node", "other")).withColumnRenamed("node", "least")
    known = sound.select("id", "label", "key").join(different.select("label", "key", F.col("id").alias("least"), "copies"), ["label", "key"])
    known = known.join(links, "least", "left").join(roots, "least", "left").select("id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("root", "least").alias("component_id"))
    found = rows.select("id").join(known, "id", "left").select("id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
    return found.select(F.col("id").alias(id_column), "n_links", "component_id", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"))
