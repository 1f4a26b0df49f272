"""Real files in storage: listed with hidden and empty ones, cut into records by many tasks, run as batches and as a stream."""

from __future__ import annotations

import csv
import io
import os
import random
import time
from datetime import date

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sluice import jobs
from sluice.functions.csvtext import csv_cells
from sluice.plans.folder import run_folder
from sluice.plans.sinks import ACCEPTED
from sluice.sources import records, storage
from sluice.sources.files import scan_csv
from sluice.sources.records import scan_records
from sluice.sources.storage import stored_files
from sluice.streaming import files as intake
from tests.test_files import FILES, HEADER, ROW, ROW2, stage

SETTLED = 200_000


def store(folder: str, key: str, text: str) -> None:
    path = os.path.join(folder, key)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)


def test_listing_has_hidden_empty_and_nested_files(spark, scratch):
    keys = {"b/input/01022026/a.csv", "b/input/01022026/_tmp.csv", "b/input/01022026/more/.x.csv", "c/input/02022026/a b+c%20.csv", "b/input/loose.csv"}
    for key in keys:
        store(scratch, key, "" if "_tmp" in key else "x\n")
    store(scratch, "b/validated-files/pass/01022026/a.csv", "x\n")
    store(scratch, "readme.txt", "x\n")
    found = stored_files(spark, scratch).collect()
    assert {f"{r.bucket}/{r.object_key}" for r in found} == keys and {r.size_bytes for r in found} == {0, 2}
    assert [r.bucket for r in stored_files(spark, f"file:{scratch}", ["02022026"]).collect()] == ["c"]


def test_many_small_files_share_tasks_and_batches(scratch):
    for number in range(100):
        store(scratch, f"b/input/{number}/a.csv", "x\ny\n")
    shares = storage._Listing({"path": scratch}).folders()
    assert len(shares) == storage.MOST_TASKS and sum(len(share.folders) for share in shares) == 101
    splits = [{"object_id": n, "path": f"{scratch}/b/input/{n}/a.csv", "size_bytes": 4, "start": 0, "end": 4, "inside": False, "before": 0} for n in range(100)]
    batches = list(records._read(scratch)(iter([pa.RecordBatch.from_pylist(splits)])))
    assert [batch.to_pylist() for batch in batches] == [[{"object_id": n, "line_no": i + 1, "raw": raw} for n in range(100) for i, raw in enumerate((b"x", b"y"))]]


def test_records_of_split_files_match_python(spark, scratch):
    """Made-up fields with quotes, commas and line breaks, in files that many tasks read a few bytes of each."""
    draw, want = random.Random(7), {}
    for number in range(12):
        rows = [["".join(draw.choices(["a", "é", '"', ",", "\n", " "], k=draw.randrange(1, 8))) for _ in range(draw.randrange(1, 4))] for _ in range(draw.choice([1, 40]))]
        text = io.StringIO()
        csv.writer(text, lineterminator="\n").writerows(rows)
        store(scratch, f"b/input/01022026/{number}.csv", text.getvalue())
        want[f"input/01022026/{number}.csv"] = list(csv.reader(io.StringIO(text.getvalue(), newline="")))
    for split in (13, 1 << 20):
        files = stored_files(spark, scratch)
        cut = scan_records(files, scratch, split).join(files.select("object_id", "object_key"), "object_id")
        found = {key: [] for key in want}
        for r in cut.withColumn("cells", csv_cells(cut["raw"].cast("string"))).orderBy("object_key", "line_no").collect():
            found[r.object_key].append(r.cells)
            assert r.line_no == len(found[r.object_key])
        assert found == want


def test_folder_run_from_files_to_outputs(spark, scratch):
    root, out = os.path.join(scratch, "storage"), os.path.join(scratch, "out")
    stage(os.path.join(root, "b"))
    store(root, "b/input/01022026/_hidden.csv", f'{HEADER}\n"River\nInn",1 A St,Hotel,1,1,,,,\n')
    store(root, "b/input/03022026/bad.csv", "Name\nInn\n")
    found = {(r.bucket, r.batch_folder): tuple(r)[2:] for r in run_folder(spark, root, date(2026, 2, 1), out, date(2026, 2, 3)).collect()}
    assert found == {("b", "01022026"): (len(FILES) + 1, 8, "Pass", 9, 1), ("b", "03022026"): (1, 0, "Fail", None, None)}
    audit = {r.file_name: r.reason for r in spark.read.parquet(f"{out}/gate-audit").collect()}
    assert audit == {name: reason for name, (_, reason) in FILES.items()} | {"_hidden.csv": None, "bad.csv": "Header mismatch"}
    accepted, rejected = jobs.read_batch_outputs(spark, out)
    assert "River\ninn" in {r.Name for r in accepted.collect()} and [r.Reject_Reason for r in rejected.collect()] == ["Invalid Bedroom Limit"]

    for name in ("_hidden.csv", *FILES):  # all files of the day are replaced by ones whose rows are rejected
        store(root, f"b/input/01022026/{name}", f"{HEADER}\nInn,1 A St,Hotel,x,1,,,,\n")
    again = run_folder(spark, root, date(2026, 2, 1), out).collect()
    assert [(r.accepted_rows, r.rejected_rows) for r in again] == [(0, len(FILES) - 1)]  # two names don't end in .csv
    accepted, rejected = jobs.read_batch_outputs(spark, out)
    assert accepted.count() == 0 and rejected.count() == len(FILES) - 1
    assert os.path.isdir(f"{out}/{ACCEPTED}/bucket=b/batch_folder=01022026")


def test_a_wrong_header_stops_the_plain_read(spark, scratch):
    store(scratch, "good.csv", f'{HEADER}\n"River\nInn",1 A St,Hotel,1,1,,,,\n')
    assert [r.name for r in scan_csv(spark, scratch, multi_line=True).collect()] == ["River\nInn"]
    store(scratch, "wrong.csv", f"{HEADER.replace('Name,Address', 'Address,Name')}\n{ROW}\n")
    with pytest.raises(Exception, match="CSV header does not conform"):
        scan_csv(spark, scratch).collect()


def take_in(spark, folder: str) -> dict:
    """Run the stream on what has settled; returns the files by their key and rows, and checks the outputs against them."""
    time.sleep(2 * SETTLED / 1e6)
    intake.run_file_intake(spark, f"{folder}/storage", f"{folder}/out", f"{folder}/checkpoint", SETTLED).awaitTermination()
    files = intake.arrived_files(spark, f"{folder}/out").collect()
    rows = intake.current_rows(spark, f"{folder}/out")
    current = {r.object_id: (r.accepted_rows, r.rejected_rows) for r in files if r.is_current}
    assert {r.object_id: (r.a, r.r) for r in rows.groupBy("object_id").agg(F.count("accepted").alias("a"), F.count("rejected").alias("r")).collect()} == current
    assert rows.count() == rows.filter("batch_folder = '01022026'").count()
    return {(r.object_key.rsplit("/", 1)[1], r.accepted_rows, r.rejected_rows, r.is_current) for r in files}


def test_replacing_files_take_the_place_of_earlier_ones(spark, scratch, monkeypatch):
    put = lambda name, *rows: store(f"{scratch}/storage", f"b/input/01022026/{name}", "\n".join([HEADER, *rows, ""]))
    put("a.csv", ROW, ROW2)
    put("_b.csv", ROW)
    store(f"{scratch}/storage", "b/input/01022026/empty.csv", "")
    first = {("a.csv", 2, 0, True), ("_b.csv", 1, 0, True), ("empty.csv", None, None, False)}
    assert take_in(spark, scratch) == first
    assert take_in(spark, scratch) == first  # nothing new

    put("a.csv")  # without records, so it fails and the earlier version stays
    assert take_in(spark, scratch) == first | {("a.csv", None, None, False)}

    put("a.csv", ROW.replace(",2,4,", ",x,4,"))
    put("c.csv", ROW)
    call = intake.FileIntake.__call__

    def lost(self, files, batch_id):  # the driver is lost when all is written, but before the stream knows
        call(self, files, batch_id)
        raise RuntimeError("lost")

    monkeypatch.setattr(intake.FileIntake, "__call__", lost)
    with pytest.raises(Exception, match="lost"):
        take_in(spark, scratch)
    monkeypatch.setattr(intake.FileIntake, "__call__", call)
    assert take_in(spark, scratch) == {("a.csv", 2, 0, False), ("a.csv", None, None, False), ("a.csv", 0, 1, True), ("_b.csv", 1, 0, True), ("c.csv", 1, 0, True), ("empty.csv", None, None, False)}
