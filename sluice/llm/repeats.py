"""Find and cut byte strings of a threshold length that occur more than once in a corpus.

The method is a depth-limited radix sort of suffixes, most significant digit
first: suffixes are told apart only through the threshold length, and those
still equal at that depth are exactly the repeated windows. To keep the sort
small at every depth,

- windows are dealt out in runs. Each window of `length` bytes holds a *lead*,
  its least hashed gram, which equal windows share at the same offset;
  neighbouring windows mostly share theirs, so a run of windows is one row;
- a pass groups rows by (lead, whole run). Runs equal as a whole are repeated
  as a whole. A run alone with its lead is unique. Only runs that share the lead
  but differ elsewhere stay open, with one representative of equal ones, and go
  to the next pass in shorter runs, down to single windows.

Every pass is a counted aggregation with map-side combining, so a passage that
a third of all documents holds is one row a task, and no group of rows is ever
gathered in one place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.rolling import BASE, Pieces, RangeHashes, mix, pieces
from sluice.session import saved

#: Windows in a run of the second pass.
RUN = 16
_RUNS = "lead long, whole long, doc long, base long, at long, size int"
_OPEN = "doc long, base long, at long, size int, data binary"
_LOW = np.uint64((1 << 24) - 1)


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each `width` consecutive values: from the suffix of one block and the prefix of the next."""
    n = len(values)
    blocks = np.full((-(-n // width), width), np.iinfo(np.uint64).max, np.uint64)
    blocks.ravel()[:n] = values
    prefix = np.minimum.accumulate(blocks, axis=1).ravel()
    suffix = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(suffix[:n - width + 1], prefix[width - 1:n])


def _runs(piece: Pieces, length: int, gram: int) -> tuple[np.ndarray, ...]:
    """Of each run of windows with one lead: lead hash, hash of the whole run, piece, first window, windows."""
    hashes = RangeHashes(piece.data)
    grams = hashes.of_every(gram)
    places = np.arange(len(grams), dtype=np.uint64)
    lead = (_sliding_least((grams & ~_LOW) | places, length - gram + 1) & _LOW).astype(np.int64)
    owner = np.repeat(np.arange(len(piece.end)), piece.end - piece.start)[:len(lead)]
    last_start = piece.end[owner] - length
    inside = last_start >= np.arange(len(lead))
    starts = np.ones(len(lead), bool)
    starts[1:] = (lead[1:] != lead[:-1]) | (owner[1:] != owner[:-1])
    first = np.flatnonzero(starts)
    last = np.minimum(np.append(first[1:], len(lead)) - 1, last_start[first])
    first, last = first[inside[first]], last[inside[first]]
    offset = (lead[first] - first).astype(np.uint64)
    return grams[lead[first]], mix(hashes.of(first, last + length) + offset * np.uint64(BASE)), owner[first], first, last - first + 1


def _leading_runs(length: int, gram: int):
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs = batch.column(0).to_numpy(zero_copy_only=False)
            for piece in pieces(batch.column(1), overlap=length - 1):
                if len(piece.data) >= length:
                    lead, whole, owner, first, size = _runs(piece, length, gram)
                    at = first - piece.start[owner] + piece.shift[owner]
                    yield _batch(_RUNS, (lead.view(np.int64), whole.view(np.int64), docs[piece.row[owner]], at, at, size))
    return of_batches


def _contexts(length: int):
    """The bytes under each open run of a text."""
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc, text, runs in zip(*(c.to_pylist() for c in batch.columns)):
                data = text.encode()
                out += [(doc, r["at"], r["at"], r["size"], data[r["at"]:r["at"] + r["size"] - 1 + length]) for r in runs]
            yield _batch(_OPEN, zip(*out) if out else ([],) * 5)
    return of_batches


def _shorter_runs(length: int, gram: int, run: int):
    """Cut open runs into runs of `run` windows, aligned to the lead, so that equal windows fall in like runs.

    The new lead is what all windows of an aligned run have in common.
    """
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, base, at, size, data in zip(*(c.to_pylist() for c in batch.columns)):
                hashes = RangeHashes(np.frombuffer(data, np.uint8))
                lead = int(np.argmin(hashes.of_every(gram) & ~_LOW))
                window = np.arange(at - base, at - base + size)
                group = (lead - window) // run
                first = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
                last = np.r_[first[1:], size] - 1
                first, last, high = window[first], window[last], lead - group[first] * run
                common = mix(hashes.of(high, high - run + 1 + length) + group[first - window[0]].astype(np.uint64))
                whole = mix(hashes.of(first, last + length) + (lead - first).astype(np.uint64) * np.uint64(BASE))
                same = np.full(len(first), doc), np.full(len(first), base)
                rows.append((common.view(np.int64), whole.view(np.int64), *same, first + base, last - first + 1))
            if rows:
                yield _batch(_RUNS, map(np.concatenate, zip(*rows)))
    return of_batches


def _batch(schema: str, columns) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
    names, types = zip(*(c.split() for c in schema.split(", ")))
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[t]) for c, t in zip(columns, types)], names=names)


def _radix_pass(runs: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """The runs that are repeated as a whole, and one representative of each run that shares only its lead."""
    shared = saved(runs.groupBy("lead").count().filter("count > 1").select("lead"), f"{name}_leads")
    runs = saved(runs.join(shared, "lead", "left_semi"), f"{name}_shared")
    groups = saved(runs.groupBy("lead", "whole").agg(F.count("*").alias("n"), F.min(F.struct("doc", "base", "at", "size")).alias("one")), f"{name}_groups")
    equal = runs.join(groups.filter("n > 1").select("lead", "whole"), ["lead", "whole"], "left_semi")
    forked = groups.groupBy("lead").count().filter("count > 1").select("lead")
    return equal.select("doc", "at", "size"), groups.join(forked, "lead", "left_semi").select("one.*")


def repeated_windows(texts: DataFrame, length: int = 400, gram: int | None = None) -> DataFrame:
    """Runs of windows (doc, at, size) of `length` bytes that also start elsewhere, from texts (doc, text)."""
    gram = gram or max(1, length // 2)
    texts = texts.select("doc", "text")
    runs = saved(texts.mapInArrow(_leading_runs(length, gram), _RUNS), "repeat_runs")
    whole, opened = _radix_pass(runs, "repeat_first")
    opened = opened.groupBy("doc").agg(F.collect_list(F.struct("at", "size")).alias("runs"))
    contexts = saved(texts.join(opened.hint("merge"), "doc").select("doc", "text", "runs").mapInArrow(_contexts(length), _OPEN), "repeat_contexts")
    shorter = saved(contexts.mapInArrow(_shorter_runs(length, gram, RUN), _RUNS), "repeat_short_runs")
    parts, opened = _radix_pass(shorter, "repeat_second")
    opened = opened.join(contexts.select("doc", "base", "data"), ["doc", "base"]).select("doc", "base", "at", "size", "data")
    single = saved(opened.mapInArrow(_shorter_runs(length, gram, 1), _RUNS), "repeat_windows")
    windows, _ = _radix_pass(single, "repeat_third")
    return whole.unionByName(parts).unionByName(windows)


def _cut(length: int):
    def of_columns(texts: pa.Array, runs: pa.Array) -> pa.Array:
        out = []
        for text, found in zip(texts.to_pylist(), runs.to_pylist()):
            data, kept, end, spans, removed = (text or "").encode(), [], 0, 0, 0
            for run in sorted(found or (), key=lambda r: r["at"]):
                at, stop = run["at"], run["at"] + run["size"] - 1 + length
                if at > end or not spans:
                    kept.append(data[end:at])
                    spans += 1
                    end = at
                removed += max(0, stop - end)
                end = max(end, stop)
            kept = b"".join([*kept, data[end:]])
            out.append({"n_bytes": len(data), "n_removed": removed, "n_spans": spans, "kept": kept})
        return pa.array(out, pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())]))
    return of_columns


def cut_repeats(documents: DataFrame, length: int = 400, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Remove every byte covered by a string of `length` bytes that also starts anywhere else in the corpus.

    Texts are UTF-8 bytes; matches never cross documents; what counts as repeated
    is judged on the input. Returns one row per input row: the id, n_bytes,
    n_removed, n_spans (maximal removed runs) and kept (the remaining bytes,
    which may cut a character in two).

    A null text counts as empty. Texts shorter than `length` stay whole. Rows
    that repeat an id and a text are two documents, so both lose what they share.
    Ids may be null. Other columns are not read. An empty table gives no rows.
    """
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).withColumn("doc", F.xxhash64("id", "text"))
    long_enough = texts.filter(F.octet_length("text") >= length)
    # Rows that repeat an id and a text have the same runs, which are needed once.
    runs = repeated_windows(long_enough, length).groupBy("doc").agg(F.collect_set(F.struct("at", "size")).alias("runs"))
    cut = F.arrow_udf(_cut(length), "n_bytes long, n_removed long, n_spans long, kept binary")
    result = texts.join(runs.hint("merge"), "doc", "left").select("id", cut("text", "runs").alias("cut"))
    return result.select(F.col("id").alias(id_column), "cut.*")
