"""Group the spelling variants of all words: each word's near words, its likeliest form, and the root of those.

The nodes of two tries are numbered: one over the words, one over the reversed words.
A word cut at one place is a pair of numbers (node of what comes before, node of what
comes after). Cut at a place that it skips, a word gives the pair that all words with
another letter there give as well, and the pair at which the word without that letter is
cut. So equal pairs are exactly the words that one replaced, deleted or inserted letter
separates, and no two words are ever compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.session import saved

RUN = r"[A-Za-z\u00C0-\u00FF]"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def slipped(text_id: Column, word: Column, every: int = 97) -> Column:
    """The word as the text has it, but about one in `every` loses a letter, chosen by a hash of id and word."""
    chance = F.crc32(F.concat(F.coalesce(text_id.cast("string"), F.lit("")), F.lit(":"), word))
    place = (chance % F.length(word)).cast("int")
    return F.when(chance % every == 0, F.concat(F.substring(word, F.lit(1), place), F.substring(word, place + 2, F.length(word)))).otherwise(word)


def word_counts(documents: DataFrame, letters: int = 5, least: int = 3) -> DataFrame:
    """word, n: the words of whole texts with at least so many letters that occur often enough.

    Words are runs of Latin letters, with A-Z in lower case and letters lost as `slipped` says.
    Null and empty texts have none; a row without an id has the empty id. Tasks count
    before they exchange, so a word that fills a third of all texts costs one row of each.
    """
    runs = documents.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(f"{RUN}{{{letters},}}"), F.lit(0))).alias("run"))
    lower = runs.select("doc_id", F.translate("run", _CAPITALS, _CAPITALS.lower()).alias("run"))
    words = lower.select(slipped(F.col("doc_id"), F.col("run")).alias("word")).filter(F.length("word") >= letters)
    return words.groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= least)


def _numbered(parts: DataFrame, part: str) -> DataFrame:
    """Number the trie nodes that the different values of a column lead to; the root, from which all start, is 0."""
    nodes = parts.select(part).filter(F.col(part) != "").distinct()
    return saved(nodes.select(F.col(part).alias("path"), (F.monotonically_increasing_id() + 1).alias("node")), "trie_nodes")


def _node(cuts: DataFrame, nodes: DataFrame, part: str) -> DataFrame:
    """Put the number of its trie node in place of a part of a word."""
    found = cuts.filter(F.col(part) != "").join(nodes, F.col(part) == nodes["path"]).drop("path", part).withColumnRenamed("node", part)
    return found.unionByName(cuts.filter(F.col(part) == "").withColumn(part, F.lit(0).cast("long")))


def near_words(words: DataFrame) -> DataFrame:
    """word, n_near, best (n, word): how many words are one letter away, and the most frequent (ties: first in code-point order).

    Words without any are left out. At most one word for each letter of the alphabet
    shares a pair of nodes, and one more that lacks that letter, so groups stay small.
    """
    at = F.posexplode(F.sequence(F.lit(0), F.length("word"))).alias("at", "_")
    cuts = words.select("word", "n", at).select("word", "n", "at")
    before = F.substring("word", F.lit(1), F.col("at"))
    letter, last = F.substring("word", F.col("at") + 1, F.lit(1)), F.substring("word", F.col("at"), F.lit(1))
    # Of a doubled letter only the first is skipped to delete it: both would give the same word.
    skips = cuts.filter(F.col("at") < F.length("word")).select(
        "word", "n", before.alias("before"), F.substring("word", F.col("at") + 2, F.length("word")).alias("after"),
        ((F.col("at") == 0) | (letter != last)).alias("deletes"), F.lit(True).alias("skips"))
    whole = cuts.select("word", "n", before.alias("before"), F.substring("word", F.col("at") + 1, F.length("word")).alias("after"),
                        F.lit(False).alias("deletes"), F.lit(False).alias("skips"))
    cuts = saved(skips.unionByName(whole), "word_cuts")
    pairs = _node(_node(cuts, _numbered(cuts, "before"), "before"), _numbered(cuts, "after"), "after")

    member = F.struct((-F.col("n")).alias("less"), "word", "deletes", "skips")
    groups = pairs.groupBy("before", "after").agg(F.array_sort(F.collect_list(member)).alias("members")).filter(F.size("members") > 1)
    # Two words are near here if both skip a letter, or one deletes a letter that the other never had.
    near = lambda a: F.filter("members", lambda b: (a["word"] != b["word"]) & ((a["skips"] & b["skips"]) | (a["deletes"] & ~b["skips"]) | (b["deletes"] & ~a["skips"])))
    found = groups.select(F.explode(F.transform("members", lambda a: F.struct(a["word"].alias("word"), near(a).alias("near")))).alias("found")).select("found.*")
    best = F.struct(F.get("near", F.lit(0))["less"].alias("less"), F.get("near", F.lit(0))["word"].alias("word"))
    return found.filter(F.size("near") > 0).groupBy("word").agg(F.sum(F.size("near")).cast("long").alias("n_near"), F.min(best).alias("best"))


def _roots(forms: DataFrame) -> DataFrame:
    """word, root: where each word's chain of forms ends. Each round doubles the steps that a word has gone."""
    reached = saved(forms.select("word", F.col("form").alias("root")), "word_roots")
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if reached.join(further, "root", "left_semi").isEmpty():
            return reached
        reached = saved(reached.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "word_roots")


def spelling_variants(words: DataFrame) -> DataFrame:
    """word, form, root, n, n_near, form_n for a table of different words with their counts n.

    A word's form is its most frequent near word, if that is at least twice as frequent;
    its root is where following forms ends, or the word itself. An empty table gives no rows.
    """
    words = saved(words.select("word", "n"), "words")
    found = words.join(near_words(words), "word", "left")
    form_n = -F.col("best.less")
    has_form = form_n >= 2 * F.col("n")
    variants = saved(found.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                                  F.when(has_form, F.col("best.word")).alias("form"), F.when(has_form, form_n).alias("form_n")), "variants")
    roots = _roots(variants.filter("form is not null"))
    return variants.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
