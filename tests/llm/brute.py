"""Plain versions of the operators, for small rows."""

from __future__ import annotations

import collections
import itertools
import re

import numpy as np

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def cut(texts, length):
    """(bytes, removed bytes, removed runs, rest) of each text."""
    data = [(t or "").encode() for t in texts]
    seen = collections.Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if seen[d[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        runs = sum(gone[i] and not (i and gone[i - 1]) for i in range(len(d)))
        out.append((len(d), sum(gone), runs, bytes(b for b, g in zip(d, gone) if not g)))
    return out


def shingles(text, words):
    found = WORD.findall((text or "").translate({i: i + 32 for i in range(65, 91)}))
    return {tuple(found[i:i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()


def groups(ids, linked):
    """The smallest id that each id reaches."""
    parent = {i: i for i in ids}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a in ids:
        for b in ids:
            if a < b and linked(a, b):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {i: root(i) for i in ids}


def unit(vector):
    ok = vector is not None and all(x is not None and np.isfinite(x) for x in vector) and any(vector)
    return np.array(vector, float) / np.linalg.norm(vector) if ok else None


def audit(documents, labels):
    """{(part, order, step): counts} of the filters A to E; documents are (id, text, source), labels map ids to (quality, toxic)."""
    texts = [(i, t or "", s or "") for i, t, s in documents]
    smallest = {}
    for i, t, _ in texts:
        smallest[t] = min(i, smallest.get(t, i))
    rows = []
    for i, t, part in texts:
        words = WORD.findall(t)
        fails = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "C": 100 * len(re.findall("[A-Z]", t)) > 5 * len(t),
                 "D": bool(re.search(r"[#$%&*|]", t)), "E": smallest[t] < i}
        rows.append((part, {f for f in fails if fails[f]}, *labels.get(i, (None, None))))
    out = {}
    for part in {r[0] for r in rows}:
        mine, shapley = [r for r in rows if r[0] == part], collections.Counter()
        for order in itertools.permutations("ABCDE"):
            for step, f in enumerate(order):
                before = set(order[:step])
                removed = [r for r in mine if f in r[1] and not r[1] & before]
                shapley[f] += len(removed)
                out[part, "".join(order), step + 1] = [
                    sum(not r[1] & (before | {f}) for r in mine), len(removed), sum(f in r[1] and bool(r[1] & before) for r in mine),
                    sum(r[1] == {f} for r in mine), sum(r[2] == 1 for r in removed), sum(r[3] == 1 for r in removed)]
        for (p, order, step), counts in out.items():
            if p == part:
                counts.append(shapley[order[step - 1]])
    return {key: tuple(counts) for key, counts in out.items()}


def variants(words):
    """{word: (form, root, n, near words, n of the form)} of a table of word counts, by comparing all pairs."""
    def near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        a, b = sorted((a, b), key=len)
        return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))

    found = {w: [v for v in words if near(v, w)] for w in words}
    best = {w: min(found[w], key=lambda v: (-words[v], v), default=None) for w in words}
    form = {w: b if b and words[b] >= 2 * words[w] else None for w, b in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {w: (form[w], root(w), n, len(found[w]), words.get(form[w])) for w, n in words.items()}
