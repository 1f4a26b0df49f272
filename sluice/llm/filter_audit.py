"""What each of several filters removes, in every order in which they could be applied.

The sets of filters already applied are the states of a lattice; applying one more
is an edge from one state to the next. How many documents an edge removes doesn't
depend on the order in which its state was reached, so a few counts for each edge
describe all orders. Counting the orders that reach a state (forward) and those that
leave it (backward) gives each edge its weight: the number of orders that use it.
The weighted removals of a filter's edges add up to its Shapley value times the
number of orders.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.session import saved

_WORD_GAP = r"[\x20\x09-\x0D]+"


def text_failures(text: Column) -> dict[str, Column]:
    """Filters on one text (null: empty), each true where the text fails: A under 50 words, B fewer than 65 %
    distinct words, C more than 5 % capitals A-Z, D any of # $ % & * |."""
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, _WORD_GAP), "")
    return {
        "A": F.size(words) < 50,
        "B": 100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 5 * F.length(text),
        "D": F.regexp_like(text, F.lit("[#$%&*|]")),
    }


def _lattice(filters: str) -> tuple[list[tuple], list[tuple]]:
    """Edges (before, added, orders) and the steps (filter_order, step, before, added) of all orders.

    States and filters are bit sets, the first filter being bit 0.
    """
    bits = [1 << i for i in range(len(filters))]
    full = (1 << len(filters)) - 1
    reaching, leaving = {0: 1}, {full: 1}
    for state in range(1, full + 1):
        reaching[state] = sum(reaching[state ^ bit] for bit in bits if state & bit)
    for state in range(full - 1, -1, -1):
        leaving[state] = sum(leaving[state | bit] for bit in bits if not state & bit)
    edges = [(state, bit, reaching[state] * leaving[state | bit]) for state in range(full) for bit in bits if not state & bit]
    steps = []
    for order in permutations(range(len(filters))):
        state = 0
        for step, i in enumerate(order, 1):
            steps.append(("".join(filters[j] for j in order), step, state, bits[i]))
            state |= bits[i]
    return edges, steps


def documents_by_failures(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents of each part by the filters they fail: part, failed (bit set), good, toxic, documents.

    Adds to `text_failures` the filter E: the same text belongs to a smaller doc_id,
    anywhere in the table. Only digests of texts are compared, so a text of any length or
    number of copies costs little: its smallest id is a minimum that tasks combine, and
    all its other documents are what is left of the total. Rows that repeat an id and
    its text stand or fall together (by the first source, if theirs differ); a row without
    an id neither fails E nor makes another fail. Several labels of an id count as their maximum.
    """
    checks = text_failures(F.col("text"))
    failed = sum((F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(checks.values())), F.lit(0))
    texts = documents.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), failed.alias("failed"),
                             F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest"))
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    kind = ["part", "failed", "good", "toxic"]
    marked = texts.join(marks, "doc_id", "left").fillna(False, ["good", "toxic"])
    rows = saved(marked.groupBy("doc_id", "digest", *kind).agg(F.count("*").alias("documents")), "filter_failures")

    first = rows.filter("doc_id is not null").groupBy("digest").agg(F.min(F.struct("doc_id", *kind, "documents")).alias("first")).select("first.*")
    unique = first.unionByName(rows.filter("doc_id is null").drop("digest"))
    copied = 1 << len(checks)
    # A text's first document doesn't fail E; all documents that are not the first of their text do.
    counted = (rows.select(*kind, "documents").withColumn("failed", F.col("failed") + copied)
               .unionByName(unique.select(*kind, "documents"))
               .unionByName(unique.select(*kind, (-F.col("documents")).alias("documents")).withColumn("failed", F.col("failed") + copied)))
    return counted.groupBy(*kind).agg(F.sum("documents").alias("documents"))


def audit_filters(counted: DataFrame, filters: str) -> DataFrame:
    """Per part, order of the filters and step: what the step's filter does there.

    `counted` has documents by part, failed (bit set over `filters`, which are one letter
    each), good and toxic. Its size is bounded by the parts, whatever the number of
    documents, and every part gets all its rows, zeros included. The number of orders is the
    factorial of the number of filters. No parts give no rows.
    """
    edges, steps = _lattice(filters)
    before, added, failed = F.col("edge.before"), F.col("edge.added"), F.col("failed")
    every_edge = F.expr("array(" + ", ".join(f"named_struct('before', {s}, 'added', {f}, 'orders', {n}L)" for s, f, n in edges) + ")")
    fails, earlier = failed.bitwiseAND(added) != 0, failed.bitwiseAND(before) != 0
    count = lambda which: F.sum(F.when(which, F.col("documents")).otherwise(0))
    per_edge = (counted.withColumn("edge", F.explode(every_edge)).groupBy("part", "edge").agg(
        count(~fails & ~earlier).alias("kept"),
        count(fails & ~earlier).alias("removed"),
        count(fails & earlier).alias("redundant"),
        count(failed == added).alias("unique_fails"),
        count(fails & ~earlier & F.col("good")).alias("good_lost"),
        count(fails & ~earlier & F.col("toxic")).alias("toxic_lost")))
    shapley = per_edge.groupBy("part", added.alias("added")).agg(F.sum(F.col("removed") * F.col("edge.orders")).alias("shapley"))
    described = per_edge.select("part", "edge.before", "edge.added", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")
    orders = counted.sparkSession.createDataFrame(steps, "filter_order string, step int, before int, added int")
    # The table of steps is as large as the number of orders, which the filters fix.
    return (described.join(shapley, ["part", "added"]).join(F.broadcast(orders), ["before", "added"])
            .select("part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"))
