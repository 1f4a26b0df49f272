"""Write a corpus as token ids in the order in which training reads it.

Documents are encoded and packed into sequences of one length. A keyed Feistel
network permutes the sequence numbers; numbers that leave the range walk on
through the network until they return, so every sequence gets one slot of its own
and no table of the order is needed. Slots are dealt to shards by range, and each
shard is a file of raw 16-bit numbers in which sequence i starts at byte
i * 2 * length: readers go straight through it, or resume anywhere.
"""

from __future__ import annotations

import base64
import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm.rolling import mix
from sluice.session import run_folder, saved
from sluice.sources.storage import open_storage

#: How these vocabularies split text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ROUNDS = 4


@functools.lru_cache(maxsize=2)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines())
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks={base64.b64decode(t): int(r) for t, r in pairs}, special_tokens={})


def permuted(index: np.ndarray, n: int, key: int) -> np.ndarray:
    """Where a keyed permutation of 0..n-1 puts each index."""
    half = max(1, (max(n - 1, 1).bit_length() + 1) // 2)
    low, half = np.uint64((1 << half) - 1), np.uint64(half)
    keys = mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(key))

    def network(x: np.ndarray) -> np.ndarray:
        left, right = x >> half, x & low
        for k in keys:
            left, right = right, left ^ (mix(right + k) & low)
        return left << half | right

    slot = network(index.astype(np.uint64))
    while (outside := slot >= n).any():
        slot[outside] = network(slot[outside])
    return slot.astype(np.int64)


def _packed(ranks: bytes, length: int):
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, block = _encoding(ranks), TaskContext.get().partitionId()
        end, rest, first, place = encoding.n_vocab, np.zeros(0, np.uint16), None, 0

        def full(tokens: np.ndarray, ids: np.ndarray) -> pa.RecordBatch:
            nonlocal place
            n = len(tokens) // length
            data = [row.tobytes() for row in tokens.reshape(n, length)]
            place += n
            return pa.RecordBatch.from_arrays([pa.array([block] * n, pa.int32()), pa.array(np.arange(place - n, place)), pa.array(ids[::length], pa.int64()), pa.array(data, pa.binary())], names=["block", "place", "first_id", "tokens"])

        for batch in batches:
            ids = batch.column(0).to_pylist()
            texts = [np.array([*encoding.encode_ordinary(t.as_py() or ""), end], np.uint16) for t in batch.column(1)]
            owner = np.repeat(np.array([-1 if i is None else i for i in ids], np.int64), [len(t) for t in texts])
            tokens = np.concatenate([rest, *texts])
            owner = np.concatenate([np.full(len(rest), first if first is not None else -1), owner])
            whole = len(tokens) // length * length
            if whole:
                yield full(tokens[:whole], owner[:whole])
            rest = tokens[whole:]
            first = owner[whole] if len(rest) else None
        if len(rest):
            yield full(np.append(rest, np.full(length - len(rest), end, np.uint16)), np.full(length, first))
    return of_batches


def _squeezed(tokens: pa.Array) -> pa.Array:
    """Each sequence compressed by itself, so that the shuffle writes less than the shards hold."""
    codec = pa.Codec("zstd", 3)
    return pa.array([codec.compress(row.as_buffer(), asbytes=True) for row in tokens], pa.binary())


def _shard(folder: str, length: int, per_shard: int):
    def of_shard(rows: pa.Table) -> pa.Table:
        slots = rows["slot"].to_numpy()
        order, shard = np.argsort(slots), int(slots[0]) // per_shard
        system, path = open_storage(folder)
        system.create_dir(path)
        name, own = f"{path}/{shard:08d}.bin", f"{path}/_{shard:08d}.{TaskContext.get().taskAttemptId()}"
        codec, tokens = pa.Codec("zstd"), rows["tokens"].combine_chunks()
        with system.open_output_stream(own) as file:
            for i in order:
                file.write(codec.decompress(tokens[int(i)].as_buffer(), 2 * length))
        system.move(own, name)  # a second attempt writes the same bytes
        return pa.table({"slot": rows["slot"], "shard": pa.array([shard] * len(rows), pa.int64()), "offset": pa.array((slots - shard * per_shard) * 2 * length), "first_id": rows["first_id"]})
    return of_shard


def write_training_order(documents: DataFrame, ranks_file: str | None = None, folder: str | None = None, length: int = 2048, per_shard: int = 8192, key: int = 1, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Write all documents as shards of token sequences, in a keyed random order.

    Each document ends with a token of its own, one past the vocabulary; the last
    sequence of a partition is filled up with it. Null and empty texts give just
    that token. Files go to `folder` (a new one in the shared folder by default),
    which all executors must reach. Returns one row per sequence: slot, shard,
    offset (in bytes) and first_id (the document it starts in, -1 without an id).
    An empty table writes nothing and gives no rows.
    """
    with open(ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = file.read()
    spark = documents.sparkSession
    folder = folder or run_folder(spark, "training_order")
    texts = documents.select(F.col(id_column).cast("long"), text_column)
    packed = saved(texts.mapInArrow(_packed(ranks, length), "block int, place long, first_id long, tokens binary"), "sequences", "zstd")
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = saved(packed.groupBy("block").count().withColumn("before", F.coalesce(F.sum("count").over(before), F.lit(0))), "blocks")
    n = blocks.agg(F.sum("count")).first()[0] or 0
    slot = F.arrow_udf(lambda index: pa.array(permuted(index.to_numpy(), n, key)), "long")
    placed = packed.join(blocks, "block").select(slot(F.col("place") + F.col("before")).alias("slot"), "first_id", F.arrow_udf(_squeezed, "binary")("tokens").alias("tokens"))
    shards = placed.groupBy(F.floor(F.col("slot") / per_shard).alias("shard")).applyInArrow(_shard(folder, length, per_shard), "slot long, shard long, offset long, first_id long")
    return saved(shards, "training_index")
