"""Exact top-k search by inner product in three phases with one threshold for all lists.

Vectors are cut into slices of their components, and each slice has its own list
of partial scores. A vector whose whole score reaches a cutoff must reach its
equal share in at least one list. So:

1. the lists of one block of rows give their best entries; whole scores of any
   k rows set a safe cutoff;
2. each list of every block gives the entries that reach their share of the cutoff;
3. the whole scores of those entries decide, and each block returns at most k a query.

Queries and rows meet in blocks of bounded size, so neither side is ever
broadcast or gathered, and all rows are gone through once.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.session import saved

#: Queries and rows that meet in one task, rows that are scored at a time, and slices of a vector.
QUERIES, ROWS, STEP, SLICES = 4096, 16_384, 1024, 4


def _matrix(column) -> np.ndarray:
    column = column.combine_chunks()
    return column.flatten().to_numpy().reshape(len(column), -1).astype(np.float64)


def _pairs(query, row, score) -> pa.Table:
    return pa.table({"query_id": pa.array(query, pa.int64()), "vec_id": pa.array(row, pa.int64()), "score": pa.array(score, pa.int64())})


def _partial(left: np.ndarray, right: np.ndarray) -> list[np.ndarray]:
    """Scores of all pairs by slice; whole numbers, so double precision adds them exactly."""
    return [a @ b.T for a, b in zip(np.array_split(left, SLICES, axis=1), np.array_split(right, SLICES, axis=1))]


def _best(query: np.ndarray, row: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k highest scores of each query, ties to the smaller row."""
    order = np.lexsort((row, -score, query))
    query, row, score = query[order], row[order], score[order]
    best = np.arange(len(query)) - np.searchsorted(query, query) < k
    return query[best], row[best], score[best]


def _meet(k: int, first: bool) -> Callable:
    """Best rows of a block for each of its queries: from the heads of the lists in the first phase, from what reaches the cutoff in the last two."""
    def of_blocks(queries: pa.Table, rows: pa.Table) -> pa.Table:
        found = _pairs([], [], [])
        if not len(queries) or not len(rows):
            return found
        query, left = queries["id"].to_numpy(), _matrix(queries["vector"])
        for at in range(0, len(rows), STEP):
            part = rows.slice(at, STEP)
            row, lists = part["id"].to_numpy(), _partial(left, _matrix(part["vector"]))
            if first:
                enough = np.zeros((len(query), len(row)), bool)
                for scores in lists:
                    np.put_along_axis(enough, np.argpartition(-scores, min(k, len(row) - 1), axis=1)[:, :k + 1], True, axis=1)
            else:
                share = queries["cutoff"].to_numpy()[:, None] / SLICES
                enough = np.logical_or.reduce([scores >= share for scores in lists])
            i, j = np.nonzero(enough & (query[:, None] != row))
            whole = sum(scores[i, j] for scores in lists)
            if not first:
                reached = whole >= queries["cutoff"].to_numpy()[i]
                i, j, whole = i[reached], j[reached], whole[reached]
            before = (found[name].to_numpy() for name in found.column_names)
            found = _pairs(*_best(*(np.concatenate(pair) for pair in zip(before, (query[i], row[j], whole.astype(np.int64)))), k))
        return found
    return of_blocks


def _in_blocks(queries: DataFrame, rows: DataFrame, meet: Callable, query_blocks: int, row_blocks: int) -> DataFrame:
    """Let every block of queries meet every block of rows, which have their block (r) already."""
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = queries.withColumn("q", F.pmod(F.xxhash64("id"), F.lit(query_blocks)).cast("int")).withColumn("r", every(row_blocks))
    right = rows.withColumn("q", every(query_blocks))
    left, right = left.toDF(*left.columns), right.toDF(*right.columns)
    return left.groupBy("q", "r").cogroup(right.groupBy("q", "r")).applyInArrow(meet, "query_id long, vec_id long, score long")


def whole_numbers(vector: Column | str, scale: int = 1024) -> Column:
    """floor(scale * x) of each component, as long."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long"))


def usable(vector: Column | str) -> Column:
    """Whether a vector is neither null nor empty and all its components are finite numbers."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(fine & (F.size(vector) > 0), F.lit(False))


def top_k(rows: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The k rows with the highest inner product for each query, ties to the smaller id.

    Both sides are (id, vector) with whole-number components and equal lengths.
    Returns query_id, rank (from 1), vec_id and score; all rows if there are
    fewer than k. A row with the query's own id is not a candidate. Rows with a
    null id or vector take no part. Rows that repeat an id are
    candidates of their own; of queries that do, one is answered.
    """
    rows, queries = (saved(x.select(F.col("id").cast("long").alias("id"), "vector").dropna(), "vectors") for x in (rows, queries))
    queries = queries.dropDuplicates(["id"])
    query_blocks, row_blocks = (max(1, -(-x.count() // size)) for x, size in ((queries, QUERIES), (rows, ROWS)))
    rows = rows.withColumn("r", F.pmod(F.xxhash64("id"), F.lit(row_blocks)).cast("int"))
    first = _in_blocks(queries, rows.filter("r = 0"), _meet(k, True), query_blocks, 1)
    kth = first.groupBy("query_id").agg(F.min("score").alias("score"), F.count("*").alias("n"))
    # With fewer than k candidates in sight, everything counts.
    cutoff = F.when(F.col("n") == k, F.col("score").cast("double")).otherwise(float("-inf"))
    asked = saved(queries.join(kth, F.col("id") == F.col("query_id"), "left").select("id", "vector", cutoff.alias("cutoff")), "cutoffs")
    best = _in_blocks(asked, rows, _meet(k, False), query_blocks, row_blocks)
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(by_score)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
