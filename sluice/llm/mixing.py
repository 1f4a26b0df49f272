"""Mix sources to target shares of words by entropy balancing.

Each document gets a rate, the number of times the mix should take it. Among
all rates that bring every source to its target and stay at or below a limit,
the ones closest to 1 (in relative entropy) are exponentials of the document's
size, min(limit, exp(tilt * size)), with one tilt per source: the solution of the
convex dual problem, found by Newton steps. Rates then become whole copies.

Documents of one source and size have the same rate, so every step works on the
counted table of sizes, which stays small however many documents there are.
Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.session import saved

#: How close the expected words come to a target, as a share of it.
TOLERANCE = 1e-6
#: Documents of one source and size that are put in order together, about.
GROUP = 10_000


def word_count(text: Column | str) -> Column:
    """Number of stretches without ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def capped_targets(sources: DataFrame, limit: float = 3.0) -> DataFrame:
    """Share all words out by weight, with no target above `limit` times its source's words.

    Takes (source, words, weight), adds target. What a capped source can't take
    goes to the others by their weights, until none is above its cap. Sources are
    capped in the order of cap over weight, so running sums tell where to stop.
    """
    cap = limit * F.col("words")
    ahead = Window.orderBy(F.col("words") / F.col("weight"), "weight", "source").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = limit * F.coalesce(F.sum("words").over(ahead), F.lit(0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(ahead), F.lit(0))
    ranked = sources.withColumn("level", (F.sum("words").over(everything) - left) / open_weight)
    # The level rises while sources are capped and falls once one is that need not be, so its peak is the answer.
    level = F.max("level").over(everything)
    return ranked.withColumn("target", F.least(cap.cast("double"), level * F.col("weight"))).select(*sources.columns, "target")


def _tilts(sizes: DataFrame, sources: DataFrame, limit: float) -> DataFrame:
    """Solve for each source's tilt; returns sources with it and their target.

    Newton steps on the logarithm of the expected words, held inside a bracket
    that shrinks with every step, and halved where a step would leave it.
    """
    ratio = F.log(F.col("target") / F.col("words"))
    state = sources.filter("target > 0").select(
        "source", "words", "target", F.lit(0.0).alias("tilt"), F.least(ratio, F.lit(0.0)).alias("low"), F.log(F.lit(limit)).alias("high"), F.lit(False).alias("done"))
    # Without its limit reached, a source at the cap takes every document `limit` times.
    state = state.withColumn("done", F.col("target") >= F.col("words") * limit * (1 - TOLERANCE)).withColumn("tilt", F.when(F.col("done"), F.col("high")).otherwise(0.0))
    while True:
        state = saved(state, "tilts")
        if state.filter("not done").isEmpty():
            return state.select("source", "tilt", "target")
        rate = F.exp(F.col("tilt") * F.col("size"))
        taken = F.col("n") * F.col("size") * F.least(rate, F.lit(limit))
        slope = F.when(rate < limit, taken * F.col("size")).otherwise(0.0)
        sums = sizes.join(state, sizes["source"].eqNullSafe(state["source"])).groupBy(state["source"], "words", "target", "tilt", "low", "high", "done").agg(F.sum(taken).alias("taken"), F.sum(slope).alias("slope"))
        low = F.when(F.col("taken") < F.col("target"), F.col("tilt")).otherwise(F.col("low"))
        high = F.when(F.col("taken") > F.col("target"), F.col("tilt")).otherwise(F.col("high"))
        step = F.col("tilt") - F.log(F.col("taken") / F.col("target")) * F.col("taken") / F.when(F.col("slope") > 0, F.col("slope"))
        near = (F.abs(F.col("taken") / F.col("target") - 1) <= TOLERANCE) | (high - low <= 1e-15)
        inside = (step > low) & (step < high)
        state = sums.select("source", "words", "target", F.when(F.col("done") | near, F.col("tilt")).when(inside, step).otherwise((low + high) / 2).alias("tilt"), low.alias("low"), high.alias("high"), (F.col("done") | near).alias("done"))


def _made_up(plan: DataFrame, limit: int) -> DataFrame:
    """Copies to add or take away (more), by source and size, so that the words that rounding left over are made up.

    Sizes take their turn from the largest down, each as much of the rest as fits
    in whole copies, or one copy more where shorter documents can't make up what is
    left but can make up for that copy. The rest soon falls below most sizes, so few
    of them change.
    """
    shorter = Window.partitionBy("source").orderBy("size").rowsBetween(Window.unboundedPreceding, -1)
    words = lambda copies: F.coalesce(F.sum(copies * F.col("size")).over(shorter), F.lit(0))
    plan = plan.withColumn("down", words(F.col("total"))).withColumn("up", words(limit * F.col("n") - F.col("total")))
    sizes = F.reverse(F.array_sort(F.collect_list(F.struct("size", "n", "total", "down", "up"))))
    plan = plan.groupBy("source").agg(sizes.alias("sizes"), (F.first("target") - F.sum(F.col("total") * F.col("size"))).alias("rest"))

    def step(state: Column, x: Column) -> Column:
        missed = lambda rest: F.greatest(rest - x["up"], -rest - x["down"], F.lit(0.0))
        within = lambda copies: F.greatest(-x["total"], F.least(limit * x["n"] - x["total"], copies))
        left = lambda copies: state["rest"] - copies * x["size"]
        fits = within((state["rest"] / x["size"]).cast("long"))
        beyond = within(fits + F.signum(left(fits)).cast("long"))
        more = F.when(missed(left(beyond)) < missed(left(fits)), beyond).otherwise(fits)
        changed = F.struct(left(more).alias("rest"), F.concat(state["changes"], F.array(F.struct(x["size"].alias("size"), more.alias("more")))).alias("changes"))
        return F.when(more == 0, state).otherwise(changed)

    start = F.struct(F.col("rest"), F.array().cast("array<struct<size:bigint,more:bigint>>").alias("changes"))
    return plan.select("source", F.explode(F.aggregate("sizes", start, step)["changes"]).alias("change")).select("source", "change.*")


def mix(sized: DataFrame, targets: DataFrame, limit: int = 3) -> DataFrame:
    """Whole copies of each document, so that every source comes near its target.

    Takes documents (id, source, size in words) and targets (source, words,
    target), which may not exceed `limit` times the words. Adds source_size,
    target, rate and copies (0 to `limit`). A source misses its target by less than
    the size of its shortest documents, unless these are all left out or all taken
    `limit` times. Null is a source of its own. Documents
    without words get no copies, as do sources with a target of 0. Rows that
    repeat an id count one by one. Reruns on the same rows give the same copies.
    """
    sizes = saved(sized.filter("size > 0").groupBy("source", "size").agg(F.count("*").alias("n")), "sizes")
    tilts = _tilts(sizes, targets, float(limit))
    # Copies of all documents of a size: running sums of their rates, rounded, so rounding never adds up.
    expected = F.col("n") * F.least(F.exp(F.col("tilt") * F.col("size")), F.lit(float(limit)))
    order = Window.partitionBy("source").orderBy(F.desc("size")).rowsBetween(Window.unboundedPreceding, 0)
    plan = sizes.join(tilts.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).select("source", "size", "n", "target", expected.alias("expected"))
    plan = plan.withColumn("upto", F.sum("expected").over(order))
    total = F.round("upto").cast("long") - F.round(F.col("upto") - F.col("expected")).cast("long")
    total = F.greatest(F.lit(0), F.least(total, limit * F.col("n")))
    plan = saved(plan.select("source", "size", "n", "target", total.alias("total"), (F.col("expected") / F.col("n")).alias("rate")), "rounded")
    changes = _made_up(plan, limit).toDF("of", "length", "more")
    plan = plan.join(changes, F.col("source").eqNullSafe(F.col("of")) & (F.col("size") == F.col("length")), "left")
    plan = saved(plan.select(F.col("source").alias("of"), F.col("size").alias("length"), "n", (F.col("total") + F.coalesce("more", F.lit(0))).alias("total"), "rate"), "copies")
    # Of n equal documents, total mod n get one copy more: the first ones by hash. Large groups are ranked in parts.
    part = F.pmod(F.xxhash64("id", F.lit(3)), F.ceil(F.col("n") / GROUP)).cast("int")
    placed = sized.join(plan, F.col("source").eqNullSafe(F.col("of")) & (F.col("size") == F.col("length")), "left").drop("of", "length")
    # Documents without a place in the plan get no copies, so they need no order.
    planned, left_out = placed.filter("n is not null").withColumn("part", part), placed.filter("n is null")
    parts = planned.groupBy("source", "size", "part").agg(F.count("*").alias("own"))
    before = Window.partitionBy("source", "size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = saved(parts.withColumn("before", F.coalesce(F.sum("own").over(before), F.lit(0))).filter("before > 0").drop("own"), "parts").toDF("s", "z", "p", "before")
    rank = F.row_number().over(Window.partitionBy("source", "size", "part").orderBy(F.xxhash64("id"), "id"))
    ranked = planned.withColumn("rank", rank).join(parts, F.col("source").eqNullSafe(F.col("s")) & (F.col("size") == F.col("z")) & (F.col("part") == F.col("p")), "left")
    place = F.col("rank") + F.coalesce("before", F.lit(0))
    copies = F.floor(F.col("total") / F.col("n")) + F.when(place <= F.pmod("total", "n"), 1).otherwise(0)
    counted = ranked.select(*sized.columns, "rate", copies.cast("int").alias("copies")).unionByName(left_out.select(*sized.columns, F.lit(0.0).alias("rate"), F.lit(0).alias("copies")))
    sources = targets.select(F.col("source").alias("of"), F.col("words").alias("source_size"), "target")
    return counted.join(sources, F.col("source").eqNullSafe(F.col("of"))).select(*sized.columns, "source_size", "target", "rate", "copies")


def cyclic_weights(sources: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Give sources, by code point with null last, the weights in turn. One row per source passes through one task."""
    place = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")))


def sized(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source") -> DataFrame:
    """Id, source and size in words of each document: all that mixing needs, saved so that texts are read once."""
    return saved(documents.select(F.col(id_column).alias("id"), F.col(source_column).alias("source"), word_count(F.col(text_column)).alias("size")), "sized")
