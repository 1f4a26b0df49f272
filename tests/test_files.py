"""The gate on real files in storage: each fixture file gets its expected verdict."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from sluice.functions.paths import file_stem
from sluice.operators import gate
from sluice.operators.rules import tag_reject_reasons
from sluice.sources.files import scan_csv
from sluice.sources.records import scan_records
from sluice.sources.storage import stored_files

HEADER = "Name,Address,Type,Bedroom Limit,Guest Limit,Expiration Date,Location,X,Y"
ROW = 'Bayou Inn,12 Elm St,Hotel,2,4,03/04/2020,"(29.96, -90.05)",3661234,520001'
ROW2 = 'River Stay,5 Oak Ave,Guest Suite,1,2,12/25/2020 10:30,"(29.9, -90.1)",3661000,520000'

# Made-up listing files for the test, including deliberately broken ones.
FILES = {
    "good.csv": (f"{HEADER}\n{ROW}\n{ROW2}\n".encode(), None),
    "snake.csv": (("﻿name,address,type,bedroom_limit,guest_limit,expiration_date,location,x,y\n"
                   f"{ROW}\n").encode(), None),
    "reordered.csv": ((",".join(HEADER.split(",")[::-1]) + "\n"
                       + '520001,3661234,"(29.96, -90.05)",03/04/2020,4,2,Hotel,12 Elm St,Bayou Inn\n').encode(), None),
    "quoted.csv": (f'{HEADER}\n"Inn, ""The"" Best",1 Main St,Hotel,1,2,,,,\n'.encode(), None),
    "a+b c.csv": (f"{HEADER}\n{ROW}\n".encode(), None),
    "gaps.csv": (f"{HEADER}\n{ROW}\n\n   \n{ROW2}\n".encode(), None),
    "all_rejected.csv": (f"{HEADER}\nInn,1 A St,Hotel,x,x,,,,\n".encode(), None),
    "notes.txt": (f"{HEADER}\n{ROW}\n".encode(), "Invalid file format"),
    "UPPER.CSV": (f"{HEADER}\n{ROW}\n".encode(), "Invalid file format"),
    "latin1.csv": (f"{HEADER}\nCaf".encode() + b"\xe9,1 A St,Hotel,1,1,,,,\n", "Invalid encoding"),
    "zero.csv": (b"", "Empty file or no data rows"),
    "header_only.csv": (f"{HEADER}\n".encode(), "Empty file or no data rows"),
    "missing_col.csv": (("Name,Address,Type,Bedroom Limit,Guest Limit,Expiration Date,Location,X\n"
                         "Inn,1 A St,Hotel,1,1,,,1\n").encode(), "Header mismatch"),
    "extra_col.csv": ((HEADER + ",Z\n" + "Inn,1 A St,Hotel,1,1,,,1,2,3\n").encode(), "Header mismatch"),
    "leading_blank.csv": (f"\n{HEADER}\n{ROW}\n".encode(), "Header mismatch"),
    "repeated_col.csv": ((HEADER + ",Name\n" + ROW + ",Dup\n").encode(), "Header mismatch"),
    "header_blank.csv": (f"{HEADER}\n\n".encode(), "Missing mandatory fields"),
    "blank_keys.csv": (f"{HEADER}\n  ,   ,Hotel,1,1,,,,\n".encode(), "Missing mandatory fields"),
    "short_rows.csv": (f"{HEADER}\nOnly Name\nAnother\n".encode(), "Missing mandatory fields"),
}


def stage(folder: str) -> str:
    batch = os.path.join(folder, "input", "01022026")
    os.makedirs(batch)
    for name, (content, _) in FILES.items():
        with open(os.path.join(batch, name), "wb") as f:
            f.write(content)
    return folder


def test_fixture_files_get_their_verdicts(spark, scratch):
    stage(os.path.join(scratch, "b"))
    objects = stored_files(spark, scratch)
    lines = scan_records(objects, scratch)
    audit = gate.audit_objects(objects, gate.object_summary(lines))
    got = {r.file_name: r.reason for r in audit.collect()}
    assert got == {name: reason for name, (_, reason) in FILES.items()}

    records = gate.bind_columns_by_name(lines, audit)
    by_file = {}
    for r in records.withColumn("stem", file_stem(F.col("source_file"))).collect():
        by_file.setdefault(r.stem, []).append(r)
    assert [(r.name, r.address, r.grid_y) for r in by_file["reordered"]] == [("Bayou Inn", "12 Elm St", "520001")]
    assert by_file["quoted"][0].name == 'Inn, "The" Best'
    assert "a+b c" in by_file
    assert len(by_file["gaps"]) == 2
    reasons = {r.Reject_Reason for r in tag_reject_reasons(records).filter(
        F.col("source_file").endswith("all_rejected.csv")).collect()}
    assert reasons == {"Invalid Bedroom Limit"}


def test_line_numbers_follow_the_file(spark, scratch):
    stage(os.path.join(scratch, "b"))
    objects = stored_files(spark, scratch).filter(F.col("object_key").endswith("gaps.csv"))
    got = sorted((r.line_no, bytes(r.raw)) for r in scan_records(objects, scratch).collect())
    want = list(enumerate(FILES["gaps.csv"][0].split(b"\n")[:-1], start=1))
    assert got == want


def test_scan_csv_reads_contract_files_with_lineage(spark, scratch):
    root = stage(scratch)
    good = os.path.join(root, "input", "01022026", "good.csv")
    df = scan_csv(spark, good)
    rows = df.collect()
    assert [r.name for r in rows] == ["Bayou Inn", "River Stay"]
    assert rows[0].source_file.endswith("/input/01022026/good.csv")
