"""Language identification in two steps: first the family, then the language within it.

Both steps let linear support vector machines decide between two classes at a
time and take the class with the most wins. Their features are counts of short
byte sequences of the lower-cased text, hashed to a fixed number of buckets.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.rolling import pieces

BUCKETS = 1 << 13
#: Labelled texts of each language that the machines are fitted on, about.
SAMPLE = 400
#: Families of languages by ISO 639-1 code; a label that is not listed is a family of its own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "af", "sv", "da", "no", "nb", "nn", "is"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca", "gl"),
    "slavic": ("ru", "uk", "be", "bg", "pl", "cs", "sk", "sl", "hr", "sr", "mk"),
    "indic": ("hi", "mr", "ne", "bn", "gu", "pa"),
    "turkic": ("tr", "az", "kk", "uz"),
    "uralic": ("fi", "et", "hu"),
}
_FAMILY = {code: family for family, codes in FAMILIES.items() for code in codes}
UNKNOWN = "und"

# Bytes as they count: letters in lower case, bytes of other scripts as they are, all else as a gap.
_FOLDED = np.array([b | 32 if chr(b).isascii() and chr(b).isalpha() else b if b >= 128 else 32 for b in range(256)], np.uint32)


def _buckets(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of the three and of the four bytes that start at each place."""
    folded = np.concatenate([_FOLDED[data], np.full(3, 32, np.uint32)])
    three = folded[:-3] | folded[1:-2] << 8 | folded[2:-1] << 16
    four = three | folded[3:] << 24
    shift = 32 - (BUCKETS.bit_length() - 1)
    return (three * np.uint32(2654435769)) >> shift, (four * np.uint32(3266489917)) >> shift


def _counts(texts: pa.Array) -> pa.Array:
    """Share of the text's sequences in each bucket, scaled to length one."""
    rows = []
    for piece in pieces(texts):
        three, four = _buckets(piece.data)
        for start, end in zip(piece.start, piece.end):
            counts = np.bincount(three[start:end], minlength=BUCKETS) + np.bincount(four[start:end], minlength=BUCKETS)
            rows.append((counts / max(1.0, np.sqrt((counts.astype(float) ** 2).sum()))).astype(np.float32))
    return pa.array(rows, pa.list_(pa.float32()))


def _fit(x: np.ndarray, positive: np.ndarray, rounds: int = 12, cost: float = 4.0) -> np.ndarray:
    """Weights of a linear support vector machine with squared hinge loss, by dual coordinate descent."""
    sign = np.where(positive, 1.0, -1.0)
    weight = np.where(positive, cost * len(x) / max(1, 2 * positive.sum()), cost * len(x) / max(1, 2 * (~positive).sum()))
    alpha, w = np.zeros(len(x)), np.zeros(x.shape[1])
    norm = np.einsum("ij,ij->i", x, x) + 0.5 / weight
    for order in np.random.default_rng(0).permuted(np.tile(np.arange(len(x)), (rounds, 1)), axis=1):
        for i in order:
            new = max(0.0, alpha[i] - (sign[i] * (x[i] @ w) - 1 + alpha[i] * 0.5 / weight[i]) / norm[i])
            w += (new - alpha[i]) * sign[i] * x[i]
            alpha[i] = new
    return w.astype(np.float32)


@dataclass
class LanguageModel:
    """Machines between families, and between the languages of each family, by their pair of classes."""

    families: dict[str, list[str]]
    machines: dict[tuple[str, str], np.ndarray]

    @classmethod
    def of(cls, languages: np.ndarray, features: np.ndarray) -> LanguageModel:
        family = np.array([_FAMILY.get(code, code) for code in languages], object)
        families = {name: sorted(set(languages[family == name])) for name in sorted(set(family))}
        machines = {}
        for classes, labels in [(list(families), family), *((codes, languages) for codes in families.values())]:
            for one, other in itertools.combinations(classes, 2):
                rows = (labels == one) | (labels == other)
                machines[one, other] = _fit(features[rows], labels[rows] == one)
        return cls(families, machines)

    def _vote(self, classes: list[str], margins: dict[tuple[str, str], np.ndarray], n: int) -> tuple[np.ndarray, np.ndarray]:
        """The class with the most wins, ties to the larger sum of margins, and how sure it is."""
        if len(classes) == 1:
            return np.zeros(n, int), np.ones(n)
        wins, total, least = np.zeros((len(classes), n)), np.zeros((len(classes), n)), np.full((len(classes), n), np.inf)
        for (i, one), (j, other) in itertools.combinations(enumerate(classes), 2):
            margin = margins[one, other]
            for k, own in ((i, margin), (j, -margin)):
                wins[k] += own > 0
                total[k] += np.tanh(own)
                least[k] = np.minimum(least[k], own)
        best = np.argmax(wins + total / (2 * len(classes)), axis=0)
        return best, 1 / (1 + np.exp(-4 * np.clip(least[best, np.arange(n)], -50, 50)))

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """The language of each text, and a score between 0 and 1. A model without languages tells none."""
        if not self.families:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        languages, scores = [], []
        for piece in pieces(texts):
            three, four = _buckets(piece.data)
            ends = np.stack([piece.start, piece.end])
            margins = {}
            length = np.sqrt(np.maximum(1, piece.end - piece.start))
            for pair, w in self.machines.items():
                sums = np.concatenate([[0.0], np.cumsum(w[three] + w[four], dtype=np.float64)])[ends]
                margins[pair] = (sums[1] - sums[0]) / length / 4
            n = len(piece.start)
            family, sure = self._vote(list(self.families), margins, n)
            for i, codes in enumerate(self.families.values()):
                within, own = self._vote(codes, margins, n)
                if i == 0:
                    language, score = np.empty(n, object), np.zeros(n)
                mine = family == i
                language[mine] = np.array(codes, object)[within[mine]]
                score[mine] = (sure * own)[mine]
            languages.extend(language)
            scores.append(score)
        return languages, np.concatenate([np.zeros(0), *scores])


def fit(labelled: DataFrame, sample: int = SAMPLE, text_column: str = "text", language_column: str = "lang") -> LanguageModel:
    """Fit on about `sample` different labelled texts of each language, chosen by a hash of the text.

    Copies of a text count once, so no language is left out or has far more texts.
    Rows with a null text or label are not learned from. If none is left, the model
    has no languages.
    """
    rows = labelled.select(F.col(text_column).alias("text"), F.col(language_column).alias("language")).dropna().withColumn("key", F.xxhash64("text"))
    counts = dict(rows.groupBy("language").agg(F.count_distinct("key")).collect())
    if not counts:
        return LanguageModel({}, {})
    share = F.create_map(*(F.lit(x) for code, n in counts.items() for x in (code, sample / n)))
    chosen = rows.filter(F.pmod("key", F.lit(1 << 20)) < share[F.col("language")] * (1 << 20)).dropDuplicates(["language", "key"])
    # Features are far larger than most texts, so few are made in one task.
    chosen = chosen.repartition(sum(min(n, sample) for n in counts.values()) // 256 + 1, "key")
    got = chosen.select("language", "key", F.arrow_udf(_counts, "array<float>")("text").alias("features")).toArrow().sort_by([("key", "ascending"), ("language", "ascending")])
    features = got["features"].combine_chunks()
    return LanguageModel.of(np.array(got["language"].to_pylist(), object), features.flatten().to_numpy().reshape(-1, BUCKETS))


def has_letter(text: Column | str) -> Column:
    """Whether a text has a letter of any script; false for null."""
    return F.coalesce(F.rlike(text, F.lit(r"\p{L}")), F.lit(False))


def language(text: Column | str, model: LanguageModel) -> Column:
    """A struct of the language and its score (0 to 1) for a text column.

    A text that is null or has no letter gets `und` and score 0, as do all texts if
    the model has no languages. Texts are read whole, whatever their length.
    """
    def of_column(texts: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays([pa.array(x, t) for x, t in zip(model.predict(texts), (pa.string(), pa.float64()))], ["language", "score"])

    text = F.col(text) if isinstance(text, str) else text
    found = F.arrow_udf(of_column, "language string, score double")(text)
    return F.when(has_letter(text), found).otherwise(F.struct(F.lit(UNKNOWN).alias("language"), F.lit(0.0).alias("score")))
