"""CSV records of stored files, where a quoted field may hold line breaks.

A large file is read by many tasks, each from one split. Whether a split starts
inside a quoted field depends on all that comes before it, so each split is first
read for both cases: does it end inside a field if it starts inside one, and if it
doesn't? Those answers, one row for each split, are chained along the file, and
then every split can be cut into records on its own. Files of one split are read
only once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.sources.storage import open_storage

SPLIT = 32 << 20
#: Records, and their bytes, after which a batch is handed to Spark.
BATCH, BATCH_BYTES = 20_000, 8 << 20
_BODY = rb'[^"]*+(?:""[^"]*+)*+'
_FIELD = rb'(?:"' + _BODY + rb'(?:"[^,\n]*+)?+|[^,\n]*+)'
#: A record up to its line break; one whose last quote never closes runs on to the end.
_RECORD = re.compile(rb"(" + _FIELD + rb"(?:," + _FIELD + rb")*+)(?:\n|\Z)")
#: What is left of a record when its text starts inside a quoted field.
_REST = re.compile(_BODY + rb'(?:"[^,\n]*+(?:,' + _FIELD + rb")*+)?+")


def _lines(file, start: int, end: int, size: int) -> tuple[bytes, int]:
    """The whole lines of a file that start within a split, and where they end."""
    file.seek(max(0, start - 1))
    data = file.read(end - max(0, start - 1))
    if start:
        first = data.find(b"\n") + 1
        data = data[first:] if first else b""
    while data and not data.endswith(b"\n") and end < size:
        more = file.read(1 << 16)
        more = more[:more.find(b"\n") + 1] or more
        data, end = data + more, end + len(more)
    return data, end


def _cut(data: bytes, inside: bool) -> tuple[list[bytes], bool]:
    """The records that start in whole lines, and whether the text after them is still inside a quoted field."""
    start = 0
    if inside:
        start = _REST.match(data).end() + 1
        if start > len(data):
            return [], True
    records = _RECORD.findall(data, start)[:-1]
    return records, bool(records) and records[-1].endswith(b"\n")


def _finished(file, record: bytes, size: int, at: int) -> bytes:
    """A record that goes on after its split, read to its end."""
    step = 1 << 16
    while True:
        file.seek(at)
        data = record + file.read(step)
        found = _RECORD.match(data)
        if found.end(1) < len(data) or at + step >= size:
            return found[1]
        step *= 4


def _look(root: str):
    """Read splits for both cases: records that start there, and whether the next split starts inside a field."""
    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage, _ = open_storage(root)
        for batch in batches:
            for split in batch.to_pylist():
                with storage.open_input_file(split["path"]) as file:
                    data, _ = _lines(file, split["start"], split["end"], split["size_bytes"])
                (outside, opens), (within, stays) = _cut(data, False), _cut(data, True) if data else ([], True)
                yield pa.RecordBatch.from_pylist([{**split, "outside": len(outside), "opens": opens, "within": len(within), "stays": stays}])
    return look


def _read(root: str):
    def numbered(splits: Iterator[dict]) -> Iterator[tuple[int, int, list[bytes]]]:
        storage, _ = open_storage(root)
        for split in splits:
            with storage.open_input_file(split["path"]) as file:
                data, end = _lines(file, split["start"], split["end"], split["size_bytes"])
                records, goes_on = _cut(data, split["inside"])
                if goes_on and records:
                    records[-1] = _finished(file, records[-1], split["size_bytes"], end)
            for i in range(0, len(records), BATCH):
                yield split["object_id"], split["before"] + i + 1, records[i:i + BATCH]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, numbers, raw, size = [], [], [], 0
        # Small files share a batch, as each one has a cost of its own.
        for object_id, first, records in numbered(split for batch in batches for split in batch.to_pylist()):
            ids += [object_id] * len(records)
            numbers += range(first, first + len(records))
            raw += records
            size += sum(map(len, records))
            if len(raw) >= BATCH or size >= BATCH_BYTES:
                yield _numbered_batch(ids, numbers, raw)
                ids, numbers, raw, size = [], [], [], 0
        if raw:
            yield _numbered_batch(ids, numbers, raw)
    return read


def _numbered_batch(ids: list[int], numbers: list[int], raw: list[bytes]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(numbers, pa.int64()), pa.array(raw, pa.binary())], ["object_id", "line_no", "raw"])


def _chained(looked: DataFrame) -> DataFrame:
    """From both cases of every split, which one holds, and how many records come before it in the file."""
    before = Window.partitionBy("object_id").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    # A split without a quote that matters keeps the case it starts in; one that swaps it counts; others settle it.
    swaps = looked.withColumn("swaps", F.coalesce(F.sum((F.col("opens") & ~F.col("stays")).cast("int")).over(before), F.lit(0)))
    settles = F.when(F.col("opens") == F.col("stays"), F.struct(F.col("opens").cast("int").alias("case"), "swaps"))
    known = swaps.withColumn("last", F.last(settles, ignorenulls=True).over(before))
    case = F.coalesce(F.col("last.case") - F.col("last.swaps"), F.lit(0)) + F.col("swaps")
    found = known.withColumn("inside", F.abs(case) % 2 == 1)
    records = F.when(F.col("inside"), F.col("within")).otherwise(F.col("outside"))
    return found.withColumn("before", F.coalesce(F.sum(records).over(before), F.lit(0)).cast("long"))


def scan_records(files: DataFrame, root: str, split: int = SPLIT) -> DataFrame:
    """Every record of some stored files, in the shape of the ``landed_lines`` table.

    `files` are rows of ``stored_files`` under the same root, best read from a saved table.
    ``line_no`` numbers a file's records from 1; ``raw`` has a record's bytes without its last
    line break. Blank lines are records, empty files have none. A record must fit into
    one task; a quote that never closes makes one of all that follows it.
    """
    size = F.col("size_bytes")
    splits = files.filter(size > 0).select("object_id", "path", "size_bytes", F.explode(F.sequence(F.lit(0).cast("long"), size - 1, F.lit(split).cast("long"))).alias("start"))
    splits = splits.withColumn("end", F.least(size, F.col("start") + split))
    total = splits.agg(F.count("*"), F.sum(F.col("end") - F.col("start"))).first()
    # So many tasks that each reads about one split, or fewer bytes if there are cores to spare.
    tasks = max(1, min(total[0], max((total[1] or 0) // split, files.sparkSession.sparkContext.defaultParallelism)))
    kinds = "object_id long, path string, size_bytes long, start long, end long"
    looked = splits.filter(size > split).repartition(tasks).mapInArrow(_look(root), f"{kinds}, outside long, opens boolean, within long, stays boolean")
    alone = splits.filter(size <= split).withColumns({"inside": F.lit(False), "before": F.lit(0).cast("long")})
    ready = alone.unionByName(_chained(looked).select(*alone.columns))
    return ready.repartition(tasks).mapInArrow(_read(root), "object_id long, line_no long, raw binary")
