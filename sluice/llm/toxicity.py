"""Score texts for toxicity with a weighted lexicon.

Texts are folded first: letters of other scripts that look Latin, accents and
digits that stand for letters become plain letters. An Aho-Corasick automaton
then finds the lexicon's entries in one pass, phrases that use such a word
harmlessly cancel it, and the sum of weights is set against the length.

The lexicon is learned from labelled texts. Entries are whole words of any length
and stems, which also match inflected forms. Where a script has no spaces between
words, each two neighbouring letters are a word. An entry counts once for each
different word before it, so a passage that is copied a thousand times weighs no
more than one.
"""

from __future__ import annotations

import re
import unicodedata
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.session import saved

#: Most labelled texts of either label that are learned from, about.
SAMPLE = 4_000
#: Lengths of stems; shorter and longer words enter whole.
SHORTEST, LONGEST = 4, 9
#: The least weight (a log ratio of rates) that enters, how many standard errors it must be from 0, and the texts that make a phrase harmless.
LEAST_WEIGHT, SURENESS, HARMLESS = 4.0, 3.0, 5

# Cyrillic and Greek letters, then digits, with the Latin letters that they stand for.
_LOOKALIKES = dict(zip("авеіјкмнорсѕтухԁɡαβεικνορτυχ", "abeijkmhopcstyxdgabeiknoptux"))
_DIGITS = dict(zip("0134578", "oieastb"))

#: Scripts without spaces between words: Thai, Lao, Burmese, Khmer, Japanese and Chinese letters.
_UNSPACED = "[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\U00020000-\U0003ffff]"
_UNSPACED_LETTER = re.compile(_UNSPACED)


def _plain(letter: str) -> str:
    base = unicodedata.normalize("NFKD", letter)[0]
    return base if base.isalnum() else " "


#: Everything but letters and digits becomes a space; accented and full-width forms lose their form.
_FOLD = ({i: " " for i in range(128) if not chr(i).isalnum()}
         | {i: _plain(chr(i)) for i in [*range(0x80, 0x250), *range(0x1E00, 0x1F00), *range(0x2000, 0x2070), *range(0x3000, 0x3004), *range(0xFF01, 0xFF5F)]}
         | {ord(k): v for k, v in (_LOOKALIKES | _DIGITS).items()})


def fold(text: str | None) -> str:
    """Lower-case words between single spaces, with one at either end; soft joints within words go.

    Letters of scripts without spaces stand alone.
    """
    plain = (text or "").replace("­", "").replace("​", "").lower().translate(_FOLD).lower()
    if not plain.isascii():
        plain = _UNSPACED_LETTER.sub(r" \g<0> ", plain)
    return f" {' '.join(plain.split())} "


@dataclass
class Lexicon:
    """Weights of word beginnings (whole words end with a space), harmless phrases, and how a level becomes a score."""

    weights: dict[str, float]
    harmless: tuple[str, ...] = ()
    slope: float = 4.0
    intercept: float = -1.0
    _automaton: object = field(default=None, repr=False, compare=False)

    def automaton(self):
        if self._automaton is None:
            self._automaton = ahocorasick.Automaton()
            for word, weight in self.weights.items():
                self._automaton.add_word(f" {word}", (len(word), weight))
            for phrase in self.harmless:
                self._automaton.add_word(fold(phrase), (len(fold(phrase)) - 2, None))
            self._automaton.make_automaton()
        return self._automaton

    def __getstate__(self):
        return self.__dict__ | {"_automaton": None}

    def level(self, text: str | None) -> float:
        """Sum of the weights found, over the logarithm of the number of words."""
        folded = fold(text)
        if not (self.weights or self.harmless):
            return 0.0
        hits, free = {}, []
        for end, (length, weight) in self.automaton().iter(folded):
            if weight is None:
                free.append((end - length, end))
            else:
                start = end - length + 1
                hits[start] = max(weight, hits.get(start, 0.0))
        if free:
            hits = {at: w for at, w in hits.items() if not any(low <= at < high for low, high in free)}
        return sum(hits.values()) / np.log2(2 + folded.count(" "))

    def score(self, level: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * level + self.intercept, -50, 50)))


def _fit_curve(level: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a logistic curve through 1/2 at the level that parts the labels best.

    Where several levels do equally well, the curve goes through the middle of them.
    """
    order = np.argsort(level, kind="stable")
    level, toxic = np.append(0.0, level[order]), toxic[order]
    wrong = np.append(0, np.cumsum(toxic)) + np.append(0, np.cumsum(1 - toxic))[-1] - np.append(0, np.cumsum(1 - toxic))
    wrong[:-1][level[:-1] == level[1:]] = len(level) * 2  # no cut between equal levels
    best = np.flatnonzero(wrong == wrong.min())
    cut = max(0.05, (level[best[0]] + level[min(best[-1] + 1, len(level) - 1)]) / 2)
    return 4 / cut, -4.0


def _words(folded: DataFrame) -> DataFrame:
    """Each word of the folded texts (word) with the word before it (before); two letters make a word where the script has no spaces."""
    listed = folded.select("toxic", F.split(F.trim("text"), " ").alias("words"))
    next_ = F.concat(F.slice("words", F.lit(2), F.size("words")), F.array(F.lit("")))
    each = listed.select("toxic", F.explode(F.arrays_zip(F.concat(F.array(F.lit("")), "words").alias("before"), F.col("words").alias("word"), next_.alias("next"))).alias("at"))
    unspaced = lambda name: F.col(f"at.{name}").rlike(f"^{_UNSPACED}$")
    word = F.when(unspaced("word") & unspaced("next"), F.concat_ws(" ", "at.word", "at.next")).otherwise(F.col("at.word"))
    return each.select("toxic", F.col("at.before").alias("before"), word.alias("word")).filter("word != ''")


def learn(labelled: DataFrame, harmless: tuple[str, ...] = ()) -> Lexicon:
    """A lexicon from texts (text) labelled toxic or not (toxic, 1 or 0); `harmless` adds phrases to those found.

    Meant for a bounded sample: its levels and telling words are collected. Null
    texts and labels are left out; without texts of both labels, nothing is
    toxic. Texts are read whole, however long; repeated rows add no evidence.
    """
    folded = labelled.dropna(subset=["text", "toxic"]).select(
        "toxic", F.arrow_udf(lambda t: pa.array([fold(x.as_py()) for x in t], pa.string()), "string")("text").alias("text"))
    pairs = _words(folded).groupBy("before", "word").agg(F.max("toxic").alias("toxic"), F.min("toxic").alias("least"), F.count("*").alias("n"))
    pairs = saved(pairs, "toxicity_pairs")
    seen = pairs.groupBy("word").agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("least")).alias("good"))
    totals = seen.agg(F.sum("bad"), F.sum("good")).first()
    if not totals[0] or not totals[1]:
        return Lexicon({}, harmless, 1.0, -5.0)
    lengths = F.filter(F.sequence(F.lit(SHORTEST), F.lit(LONGEST)), lambda n: n <= F.length("word"))
    stems = F.transform(lengths, lambda n: F.substring("word", F.lit(1), n))
    starts = seen.select(F.explode(F.concat(stems, F.array(F.concat("word", F.lit(" "))))).alias("start"), "bad", "good").groupBy("start").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
    odds = F.log((F.col("bad") + 0.5) / totals[0]) - F.log((F.col("good") + 0.5) / totals[1])
    spread = F.sqrt(1 / (F.col("bad") + 0.5) + 1 / (F.col("good") + 0.5))
    found = {r["start"]: r["weight"] for r in starts.select("start", odds.alias("weight"), spread.alias("spread")).filter((F.col("weight") >= SURENESS * F.col("spread")) & (F.col("weight") >= LEAST_WEIGHT)).collect()}
    # A stem says it all unless a longer one of it is much more telling.
    weights = {s: found[s] for s in sorted(found) if not any(found.get(s[:n], -9.0) > found[s] - 1 for n in range(SHORTEST, min(len(s), LONGEST + 1)))}
    bare = Lexicon(weights, harmless)
    if weights:
        known = labelled.sparkSession.createDataFrame([(w,) for w in sorted({w.rstrip() for w in weights})], "word string")
        clean = pairs.filter((F.col("toxic") == 0) & (F.col("n") >= HARMLESS) & (F.col("before") != "")).join(known, "word", "left_semi")
        bare.harmless += tuple(sorted(f"{r['before']} {r['word']}" for r in clean.collect()))
    levels = folded.select("toxic", level("text", bare).alias("level")).toArrow()
    bare.slope, bare.intercept = _fit_curve(levels["level"].to_numpy(), levels["toxic"].to_numpy().astype(float))
    return bare


def level(text: Column | str, lexicon: Lexicon) -> Column:
    """The weights found in each text, set against its length; 0 for null and empty texts."""
    return F.arrow_udf(lambda texts: pa.array([lexicon.level(t.as_py()) for t in texts], pa.float64()), "double")(text)


def toxicity(text: Column | str, lexicon: Lexicon) -> Column:
    """A score from 0 to 1 for each whole text, higher where a toxic label is likelier; defined for null and empty texts."""
    return F.arrow_udf(lambda texts: pa.array(lexicon.score(np.array([lexicon.level(t.as_py()) for t in texts], float))), "double")(text)


def labelled_sample(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """Texts of about `sample` documents of either label at most, chosen by a hash of their ids.

    The chosen ids are few by that bound, so they are broadcast and the texts are not shuffled.
    """
    labels = labels.select("doc_id", "toxic").dropna()
    counts = dict(labels.groupBy("toxic").count().collect())
    share = F.create_map(*(F.lit(x) for label, n in counts.items() for x in (label, min(1.0, sample / n)))) if counts else F.create_map(F.lit(0), F.lit(1.0))
    chosen = labels.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share[F.col("toxic")] * (1 << 20))
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")
