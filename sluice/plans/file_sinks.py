"""Outputs per input file, each written by the task that holds the file's rows.

Spark's own writer puts partition folders in place one after another, on the driver. That is
fine for batches, but takes longer than all other work for tens of thousands of files. Here
tasks write the files themselves, into the same folders: ``<root>/<set>/<key>=<value>/...``.
A file is written under a hidden name and then takes the place of the earlier run's file at once.
What else an earlier run left for a processed input file is emptied; readers skip empty files.
"""

from __future__ import annotations

import csv
import io
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.plans.sinks import ACCEPTED, REJECTED, WRITE_OPTIONS, partition_dir
from sluice.sources.storage import open_storage

#: An input file with more rows is written in several parts, by as many tasks.
PART_ROWS = 1_000_000
#: Names the input file, part and number of parts that a row is written to.
TARGET = "_target"
#: Marks a row that stands for a whole part, after that part's rows; it makes sure that earlier outputs go.
END = "~"


def gathered(tagged: DataFrame, files: DataFrame, root: str, keys: tuple[str, ...], part_rows: int = PART_ROWS,
             folders: tuple[str, ...] = (ACCEPTED, REJECTED)) -> DataFrame:
    """Tagged rows with ``TARGET``, all rows of a target in one task, ready to be cleaned and written.

    `files` has one row for each processed input file: the keys, ``accepted_rows`` and ``rejected_rows``.
    """
    n_rows = F.col("accepted_rows") + F.col("rejected_rows")
    parts = files.select(*keys, F.greatest(F.ceil(n_rows / part_rows), F.lit(1)).alias("_parts"))
    # Few files can be large, so their list is short.
    rows = tagged.join(F.broadcast(parts.filter(F.col("_parts") > 1)), list(keys), "left").fillna(1, ["_parts"])
    rows = rows.withColumns({"_part": F.monotonically_increasing_id() % F.col("_parts"), "_end": F.lit(False)})
    storage, top = open_storage(root)
    if any(found.type != fs.FileType.NotFound for found in storage.get_file_info([f"{top}/{folder}" for folder in folders])):
        ends = parts.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_parts") - 1)).alias("_part"), F.lit(True).alias("_end"))
        rows = rows.unionByName(ends, allowMissingColumns=True)
    target = F.concat_ws("\0", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys], "_part", "_parts")
    return rows.withColumn(TARGET, target).repartition(TARGET)


def write_gathered(rows: DataFrame, root: str, keys: tuple[str, ...]) -> None:
    """Write ``gathered`` rows, given as ``TARGET``, ``_end`` and the structs ``accepted`` and ``rejected``, of which one is null."""
    sets = {"accepted": ACCEPTED, "rejected": REJECTED}
    headers = {}
    for name, folder in sets.items():
        text = io.StringIO()
        csv.writer(text, lineterminator="\n").writerow(rows.schema[name].dataType.names)
        headers[folder] = text.getvalue().encode()
    into = F.when(F.col("_end"), F.lit(END)).when(F.col("accepted").isNotNull(), F.lit(ACCEPTED)).otherwise(F.lit(REJECTED))
    line = F.when(F.col("accepted").isNotNull(), F.to_csv("accepted", WRITE_OPTIONS)).otherwise(F.to_csv("rejected", WRITE_OPTIONS))
    lines = rows.select(F.concat_ws("\0", TARGET, into).alias("target"), F.when(~F.col("_end"), line).alias("line"))

    def as_text(out: pa.NativeFile, folder: str):
        out.write(headers[folder])
        return lambda rows: out.write("".join(f"{line}\n" for line in rows["line"].to_pylist()).encode()), out.close

    _write(lines, root, keys, tuple(headers), ".csv", as_text)


def write_gathered_tables(rows: DataFrame, root: str, keys: tuple[str, ...], folder: str) -> None:
    """Write ``gathered`` rows, given with ``TARGET`` and ``_end``, as one set of Parquet files that have all other columns."""
    def as_table(out: pa.NativeFile, _: str):
        writers = []

        def add(rows: pa.RecordBatch) -> None:
            schema = pa.schema([(f.name, _nullable(f.type)) for f in rows.schema])
            if not writers:
                writers.append(pq.ParquetWriter(out, schema))
            writers[0].write_batch(rows.cast(schema))

        def close() -> None:
            writers[0].close()
            out.close()
        return add, close

    into = F.when(F.col("_end"), F.lit(END)).otherwise(F.lit(folder))
    found = rows.select(F.concat_ws("\0", TARGET, into).alias("target"), *[c for c in rows.columns if c not in (TARGET, "_end")])
    _write(found, root, keys, (folder,), ".parquet", as_table)


def _nullable(kind: pa.DataType) -> pa.DataType:
    """A type whose fields may be null, as those of a null struct are."""
    return pa.struct([(f.name, _nullable(f.type)) for f in kind]) if pa.types.is_struct(kind) else kind


def _write(rows: DataFrame, root: str, keys: tuple[str, ...], folders: tuple[str, ...], suffix: str, begin) -> None:
    """Write rows to the files their first column names; `begin` starts one and returns how to add rows and how to end it."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage, top = open_storage(root)
        target, add, close, hidden, path, written = None, None, None, None, None, set()

        def finish() -> None:
            if close:
                close()
                storage.move(hidden, path)
                written.add(path)

        for batch in batches:
            runs, start = pc.run_end_encode(batch.column(0)), 0
            values = batch.select(batch.schema.names[1:])
            for found, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
                if found != target:
                    finish()
                    target, add, close = found, None, None
                    *names, part, parts, into = found.split("\0")
                    if into == END:
                        _empty_others(storage, [partition_dir(f"{top}/{folder}", keys, names) for folder in folders], suffix, int(part), int(parts), written)
                        written.clear()
                    else:
                        folder = partition_dir(f"{top}/{into}", keys, names)
                        path, hidden = f"{folder}/{_name(int(part), suffix)}", f"{folder}/.{uuid.uuid4().hex}"
                        storage.create_dir(folder)
                        add, close = begin(storage.open_output_stream(hidden), into)
                if add:
                    add(values.slice(start, end - start))
                start = end
        finish()
        yield pa.RecordBatch.from_pydict({"path": pa.array([], pa.string())})

    written = rows.sortWithinPartitions("target").mapInArrow(write, "path string")
    written.write.format("noop").mode("overwrite").save()


def _name(part: int, suffix: str) -> str:
    return f"part-{part:05d}{suffix}"


def _empty_others(storage: fs.FileSystem, folders: list[str], suffix: str, part: int, parts: int, written: set[str]) -> None:
    """Empty what earlier runs wrote as this part; the first part also answers for names that no part has now."""
    current = {_name(n, suffix) for n in range(parts)}
    for folder in folders:
        for file in storage.get_file_info(fs.FileSelector(folder, allow_not_found=True)):
            ours = file.base_name == _name(part, suffix) or (part == 0 and file.base_name not in current)
            if ours and file.size and file.path not in written and not file.base_name.startswith((".", "_")):
                storage.open_output_stream(file.path).close()
