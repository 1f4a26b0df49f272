"""Count the tokens of texts, by merging byte pairs for many words at once.

Texts are cut into stretches that no token crosses, and each different stretch
into pre-tokens by the tokenizer file's own rule. The symbols of all new
pre-tokens lie in one ragged numpy array. In every round, each pre-token has its
pair of lowest rank merged, all of them at the same time, until none has a pair
left; the symbols that survive are its tokens.
"""

from __future__ import annotations

import functools
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tokenizers
from pyspark.sql import Column
from pyspark.sql import functions as F

#: White space as Unicode has it: str.isspace without the four separators from \x1c on.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Tokens hold white space only at their start, so none crosses the end of one of these.
_STRETCH = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
_STRETCH_END = re.compile(f"[^{_SPACE}](?=[{_SPACE}])")
#: Characters that a task handles at once, and those of the stretches whose counts it remembers.
PORTION, REMEMBERED = 1 << 20, 1 << 24
_NONE = np.int64(1 << 40)


def _lowest_nearby(ranks: np.ndarray, reach: int) -> np.ndarray:
    """Of each place, the lowest rank at most `reach` places away."""
    lowest, width = np.pad(ranks, reach, constant_values=_NONE), 1
    while 2 * width <= 2 * reach + 1:
        lowest, width = np.minimum(lowest[:-width], lowest[width:]), 2 * width
    rest = 2 * reach + 1 - width
    return np.minimum(lowest[:len(ranks)], lowest[rest:rest + len(ranks)])


class Merges:
    """The merges of a vocabulary as sorted arrays, to look up many pairs at once."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]]):
        self.size = max(vocabulary.values()) + 1
        pairs = np.array([vocabulary[a] * self.size + vocabulary[b] for a, b in merges], np.int64)
        self.rank = np.append(np.argsort(pairs, kind="stable"), _NONE)
        self.pair = np.append(np.sort(pairs), np.iinfo(np.int64).max)
        self.made = np.array([vocabulary[a + b] for a, b in merges], np.int64)
        self.longest = max(map(len, vocabulary))

    def ranks(self, symbols: np.ndarray, owner: np.ndarray) -> np.ndarray:
        """The rank of each symbol's pair with the next one; the last symbol of an owner has none."""
        ranks = np.full(len(symbols), _NONE)
        pairs = symbols[:-1] * self.size + symbols[1:]
        at = np.searchsorted(self.pair, pairs)
        ranks[:-1] = np.where((self.pair[at] == pairs) & (owner[:-1] == owner[1:]), self.rank[at], _NONE)
        return ranks

    def surviving(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """How many symbols are left of each sequence when no pair can be merged any more.

        A sequence much longer than any token merges many pairs in one round: each that
        has the lowest rank within the length of the longest token. What happens further
        away can't reach such a pair before it is merged.
        """
        owner, counts = np.repeat(np.arange(len(lengths)), lengths), lengths.copy()
        is_long = lengths > 4 * self.longest
        while len(symbols):
            ranks = self.ranks(symbols, owner)
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            lowest = np.repeat(np.minimum.reduceat(ranks, starts), np.diff(starts, append=len(owner)))
            active = lowest < _NONE
            if (far := is_long[owner]).any():
                lowest = np.where(far, _lowest_nearby(ranks, self.longest), lowest)
            chosen = (ranks == lowest) & (ranks < _NONE)
            # In a run of one symbol the pairs overlap: from the run's start on, every second one is merged.
            places = np.arange(len(ranks))
            run = np.maximum.accumulate(np.where(np.diff(ranks, prepend=-1) != 0, places, 0))
            chosen &= chosen[run] & ((places - run) % 2 == 0)
            symbols = np.where(chosen, self.made[np.where(chosen, ranks, 0)], symbols)
            kept = np.append(True, ~chosen[:-1])
            counts -= np.bincount(owner[~kept], minlength=len(counts))
            kept &= active
            symbols, owner = symbols[kept], owner[kept]
        return counts


class Counter:
    """Counts the tokens of texts under one tokenizer file."""

    def __init__(self, definition: str):
        parts = json.loads(definition)
        model, special = parts["model"], parts["added_tokens"]
        plain = parts["normalizer"] is None and parts["pre_tokenizer"]["type"] == "ByteLevel" and not parts["pre_tokenizer"]["add_prefix_space"]
        if model["type"] != "BPE" or not plain or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in special):
            raise ValueError("only byte-level BPE files that leave texts as they are can be read here")
        self.merges = Merges(model["vocab"], [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]])
        self.letters = np.zeros(1 << 9, np.int64)  # ids of the letters that stand for single bytes
        for letter, number in model["vocab"].items():
            if len(letter) == 1:
                self.letters[ord(letter)] = number
        self.special = re.compile("|".join(re.escape(t["content"]) for t in special) or "(?!)")
        self.split = tokenizers.pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str
        self.known: dict[str, int] = {}
        self.remembered = 0

    def _learn(self, stretches: set[str]) -> None:
        """Count the tokens of new stretches; each different pre-token is merged once."""
        pieces = {s: [piece for piece, _ in self.split(s)] for s in stretches}
        different = dict.fromkeys(piece for found in pieces.values() for piece in found)
        symbols = self.letters[np.frombuffer("".join(different).encode("utf-16-le"), np.uint16)]
        counts = self.merges.surviving(symbols, np.fromiter(map(len, different), np.int64, len(different)))
        different = dict(zip(different, counts.tolist()))
        self.known |= {s: sum(map(different.__getitem__, found)) for s, found in pieces.items()}
        self.remembered += sum(map(len, stretches))

    def _portions(self, text: str) -> Iterator[tuple[str, int]]:
        """Parts of a text that no token crosses, each with the number of special tokens before it."""
        start = 0
        for match in [*self.special.finditer(text), None]:
            end = match.start() if match else len(text)
            while end - start > PORTION and (cut := _STRETCH_END.search(text, start + PORTION, end)):
                yield text[start:cut.end()], 0
                start = cut.end()
            yield text[start:end], int(match is not None)
            start = match.end() if match else end

    def count(self, texts: list[str | None]) -> np.ndarray:
        """The number of tokens of each text."""
        counts, waiting, size = np.zeros(len(texts), np.int64), [], 0

        def settle() -> None:
            if new := set().union(*(found for _, found in waiting)).difference(self.known):
                self._learn(new)
            for number, found in waiting:
                counts[number] += sum(map(self.known.__getitem__, found))
            waiting.clear()
            if self.remembered > REMEMBERED:
                self.known, self.remembered = {}, 0

        for number, text in enumerate(texts):
            for portion, special in self._portions(text or ""):
                counts[number] += special
                waiting.append((number, _STRETCH.findall(portion)))
                size += len(portion)
                if size >= PORTION:
                    settle()
                    size = 0
        settle()
        return counts


@functools.lru_cache(maxsize=2)
def _counter(definition: str) -> Counter:
    return Counter(definition)


def token_count(text: Column | str, tokenizer_file: str | None = None) -> Column:
    """The number of tokens (long) of a text column under a byte-level vocabulary.

    The file is read once, on the driver, and defaults to `byte_bpe_50k.json` in the
    folder TOKENIZER_DIR. Null and empty texts have no tokens; a special token's
    string in a text counts as that one token. Texts of any length are counted whole,
    and repeated texts each on their own.
    """
    with open(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    return F.arrow_udf(lambda texts: pa.array(_counter(definition).count(texts.to_pylist()), pa.int64()), "long")(text)
