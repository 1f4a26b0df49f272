"""Byte-pair encoding by a tokenization automaton, and decoding by its arc labels.

Reads the tokenizer files of lower-casing vocabularies with word ends
(`</w>`). The merges are compiled one after another, each as a gadget on the
automaton that reads sequences of tokens: the merge (u, v) cuts the arc v at the
state that u leads to, and adds a token uv that leads to a copy of v's state.
What remains are the token sequences that byte-pair merging would produce, one
for each word. Copies are kept as a link to the copied state and the time of
copying, so the automaton takes as much memory as the list of merges.

Words are then encoded from a table of states. A state is a prefix of a word; its
row holds the last token of that prefix and the state before it. Rows are made
when a state is first reached and read from the table ever after.
"""

from __future__ import annotations

import functools
import itertools
import json
import os
import re

import numpy as np
import pyarrow as pa
import tokenizers
from pyspark.sql import Column
from pyspark.sql import functions as F

END = "</w>"
#: White space is as Unicode has it, without the four separators that str.split also takes.
_SPACE = re.compile("[\t-\r \x85\xa0  -     　]+")
_SEPARATORS = re.compile("[\x1c-\x1f]")
#: The rule by which these files split folded text, and what it comes to for printable ASCII.
_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_ASCII = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^a-z0-9]+")
_NEVER = float("inf")
#: How many words and table states a task keeps before it starts afresh.
MOST_WORDS, MOST_STATES, LONG_WORD = 200_000, 300_000, 60


class MergeAutomaton:
    """The deterministic automaton of one vocabulary and its merges."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]]):
        self.ids = vocabulary
        self.cut: dict[tuple[str, str], int] = {}
        self.copied: dict[str, tuple[str, str, int]] = {}
        for time, (left, right) in enumerate(merges):
            self.cut[left, right] = time
            self.copied.setdefault(left + right, (left, right, time))
        self.longest = max(map(len, vocabulary), default=1)
        self.arcs: dict[tuple[str, str], bool] = {}
        self.states: dict[str, tuple[str, str]] = {}  # of each prefix: its last token, and the prefix before that

    def has_arc(self, after: str, token: str) -> bool:
        """Whether the state that one token leads to has an arc for another."""
        found = self.arcs.get((after, token))
        if found is None:
            found = self.arcs[after, token] = self._has_arc(after, token)
        return found

    def _has_arc(self, after: str, token: str) -> bool:
        # An arc was there when its token was made if its left part's arc was, and so on down;
        # a copied state lacks what had been cut from the state it copies by then.
        part, made = token, _NEVER
        while True:
            state, copied = after, _NEVER
            while True:
                time = self.cut.get((state, part))
                if time is not None and time < copied and time <= made:
                    return False
                if state not in self.copied:
                    break
                _, state, copied = self.copied[state]
            if part not in self.copied:
                return True
            part, _, made = self.copied[part]

    def _state(self, prefix: str) -> tuple[str, str]:
        found = self.states.get(prefix)
        if found is None:
            found = self.states[prefix] = self._step(prefix, "")
        return found

    def _step(self, read: str, suffix: str) -> tuple[str, str]:
        """The last token of what was read, and the state before it: the one that has an arc for that token."""
        for start in range(max(0, len(read) - self.longest), len(read)):
            token = read[start:] + suffix
            if token in self.ids and (start == 0 or self.has_arc(self._state(read[:start])[0], token)):
                return token, read[:start]
        raise ValueError(f"the vocabulary lacks the character {read[-1]!r}")

    def encode(self, word: str) -> list[int]:
        """Token ids of one pre-split word, given in byte letters."""
        if len(self.states) > MOST_STATES:
            self.states.clear()
            self.arcs.clear()
        if len(word) > LONG_WORD:  # from the start on, so that no state waits for a chain of others
            return self._encode_long(word)
        token, rest = self._step(word, END)
        ids = [self.ids[token]]
        while rest:
            token, rest = self._state(rest)
            ids.append(self.ids[token])
        return ids[::-1]

    def _encode_long(self, word: str) -> list[int]:
        last, starts = [""], [0]
        for end in range(1, len(word) + 1):
            suffix = END if end == len(word) else ""
            for start in range(max(0, end - self.longest), end):
                token = word[start:end] + suffix
                if token in self.ids and (start == 0 or self.has_arc(last[start], token)):
                    break
            last.append(token)
            starts.append(start)
        ids, end = [], len(word)
        while end:
            ids.append(self.ids[last[end]])
            end = starts[end]
        return ids[::-1]


class _Memory(dict):
    """What a function gave for the short words seen of late."""

    def __init__(self, function):
        self.function = function

    def __missing__(self, word: str) -> tuple[int, ...]:
        found = self.function(word)
        if len(self) >= MOST_WORDS:
            self.clear()
        if len(word) <= LONG_WORD:
            self[word] = found
        return found


class Tokenizer:
    """A tokenizer file: how it splits and folds text, its special tokens, and its automaton."""

    def __init__(self, definition: str):
        parts = json.loads(definition)
        model = parts["model"]
        if model["type"] != "BPE" or model.get("end_of_word_suffix") != END or parts["decoder"] is not None:
            raise ValueError("only BPE vocabularies with word ends and no decoder are read here")
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.automaton = MergeAutomaton(model["vocab"], merges)
        special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        self.labels = {i: t for t, i in (model["vocab"] | special).items()}
        self.special = special
        self.find_special = re.compile("(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")") if special else None
        # Unicode's tables differ by version, so folding and splitting are left to the file's own library.
        rules = tokenizers.Tokenizer.from_str(json.dumps(parts | {"model": {"type": "BPE", "vocab": {}, "merges": []}}))
        self.fold, self.split = rules.normalizer.normalize_str, rules.pre_tokenizer.pre_tokenize_str
        # Printable ASCII needs no tables, so most words are split right here.
        pattern = next((p["pattern"]["Regex"] for p in parts["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split"), None)
        self.split_ascii = _ASCII.findall if pattern == _PATTERN else None
        self.words = _Memory(self._word)
        self.pieces: dict[str, list[int]] = {}

    def _word(self, word: str) -> tuple[int, ...]:
        """Ids of a stretch of text without white space."""
        if self.split_ascii and word.isascii() and word.isprintable():
            pieces = self.split_ascii(word.lower())
        else:
            pieces = [piece for piece, _ in self.split(self.fold(word))]
        ids = []
        for piece in pieces:
            found = self.pieces.get(piece)
            if found is None:
                found = self.automaton.encode(piece)
                if len(self.pieces) >= MOST_WORDS:
                    self.pieces.clear()
                if len(piece) <= LONG_WORD:
                    self.pieces[piece] = found
            ids += found
        return tuple(ids)

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of a text; a null is empty."""
        parts = self.find_special.split(text or "") if self.find_special and "<" in (text or "") else [text or ""]
        ids = []
        for part in parts:
            if part in self.special:
                ids.append((self.special[part],))
            else:
                words = _SPACE.split(part) if _SEPARATORS.search(part) else part.split()
                ids.extend(map(self.words.__getitem__, words))
        return np.fromiter(itertools.chain.from_iterable(ids), np.int32)

    def decode(self, ids: list[int]) -> str:
        """The labels of the ids, with a space between them."""
        return " ".join(map(self.labels.__getitem__, ids))


@functools.lru_cache(maxsize=2)
def _tokenizer(definition: str) -> Tokenizer:
    return Tokenizer(definition)


def _definition(path: str | None) -> str:
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def encode(text: Column | str, tokenizer_file: str | None = None) -> Column:
    """Token ids (array of int) of a text column, without added special tokens.

    The file is read once, on the driver, and defaults to `word_bpe_49k.json`
    in the folder TOKENIZER_DIR. Null and blank texts give an empty array; the
    strings of special tokens in a text become those tokens. Texts of any length
    are encoded whole.
    """
    definition = _definition(tokenizer_file)

    def of_column(texts: pa.Array) -> pa.Array:
        tokenizer = _tokenizer(definition)
        ids = [tokenizer.encode(t.as_py()) for t in texts]
        ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
        return pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, np.int32), *ids]))

    return F.arrow_udf(of_column, "array<int>")(text)


def decode(ids: Column | str, tokenizer_file: str | None = None) -> Column:
    """The text of a column of token ids: their labels with spaces between; special tokens are kept, null is empty."""
    definition = _definition(tokenizer_file)

    def of_column(column: pa.Array) -> pa.Array:
        tokenizer = _tokenizer(definition)
        return pa.array([tokenizer.decode(x.values.to_numpy().tolist() if x.is_valid else []) for x in column], pa.string())

    return F.arrow_udf(of_column, "string")(ids)


def round_trip(text: Column | str, tokenizer_file: str | None = None) -> Column:
    """A struct of a text's token ids and what they decode to, as `encode` and `decode` give them, in one pass over the text."""
    definition = _definition(tokenizer_file)

    def of_column(texts: pa.Array) -> pa.Array:
        tokenizer = _tokenizer(definition)
        ids = [tokenizer.encode(t.as_py()) for t in texts]
        ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
        lists = pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, np.int32), *ids]))
        return pa.StructArray.from_arrays([lists, pa.array([tokenizer.decode(x.tolist()) for x in ids], pa.string())], ["ids", "decoded"])

    return F.arrow_udf(of_column, "ids array<int>, decoded string")(text)
