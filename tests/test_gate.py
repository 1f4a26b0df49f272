"""The gate and the record binding agree with plain-Python versions on the intake tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from sluice import jobs
from sluice.operators import gate
from sluice.plans import batch
from sluice.sources.tables import Intake
from tests import brute


def test_file_audit_matches_python_gate(spark, tables_root):
    got = {r.object_id: r.reason for r in jobs.file_audit(spark, tables_root).collect()}
    assert got == brute.audit(tables_root)


def test_statuses_and_destinations(spark, tables_root):
    for r in jobs.file_audit(spark, tables_root).collect():
        assert (r.status == "Pass") == (r.reason is None)
        zone = "validated-files/pass/" if r.status == "Pass" else "validated-files/fail/"
        assert r.destination == f"{zone}{r.batch_folder}/{r.file_name}"


def test_bound_records_and_tags_match_python(spark, tables_root):
    passing = {oid for oid, reason in brute.audit(tables_root).items() if reason is None}
    want = sorted((oid, ln, brute.standard_reason(n, a, b, g)) for oid, ln, n, a, b, g
                  in brute.bound_records(tables_root, passing))
    t = Intake(spark, tables_root)
    tagged = batch.tagged_records(t.lines, batch.gate(t.objects, t.lines))
    got = sorted((r.object_id, r.line_no, r.Reject_Reason)
                 for r in tagged.select("object_id", "line_no", "Reject_Reason").collect())
    assert got == want


def test_admitted_plus_headers_are_all_lines(spark, tables_root):
    t = Intake(spark, tables_root)
    audit = batch.gate(t.objects, t.lines)
    passing = audit.filter(F.col("status") == "Pass").select("object_id").distinct()
    all_lines = t.lines.join(passing, "object_id", "left_semi").count()
    admitted = gate.admit_passed_rows(t.lines, audit).count()
    assert admitted + passing.count() == all_lines


def test_reordered_header_binds_by_name(spark, scratch):
    # Made-up files for the test: one in contract order, one with columns reversed.
    header = ["Name", "Address", "Type", "Bedroom Limit", "Guest Limit", "Expiration Date", "Location", "X", "Y"]
    row = ["inn", "5 elm st", "Hotel", "2", "4", "03/04/2020", '"(29.9, -90.1)"', "1", "2"]
    lines = []
    for oid, (h, r) in enumerate([(header, row), (header[::-1], row[::-1])], start=1):
        lines += [(oid, 1, bytearray(",".join(h).encode())), (oid, 2, bytearray(",".join(r).encode()))]
    lines_df = spark.createDataFrame(lines, "object_id long, line_no int, raw binary")
    objects = spark.createDataFrame(
        [(1, "b", "input/01022026/good.csv"), (2, "b", "input/01022026/reordered.csv")],
        "object_id long, bucket string, object_key string")
    audit = gate.audit_objects(objects, gate.object_summary(lines_df))
    bound = gate.bind_columns_by_name(lines_df, audit).orderBy("object_id").collect()
    assert [r.status for r in audit.orderBy("object_id").collect()] == ["Pass", "Pass"]
    assert [(r.name, r.address, r.grid_y) for r in bound] == [("inn", "5 elm st", "2")] * 2


def test_batch_verdict_and_gate_run_shapes(spark, tables_root):
    verdict = jobs.batch_verdict(spark, tables_root).collect()
    for r in verdict:
        if r.n_files == 0:
            assert (r.status, r.reason) == ("Fail", "No input files")
        elif r.n_passed == 0:
            assert (r.status, r.reason) == ("Fail", "No files passed validation")
        else:
            assert r.status == "Pass" and r.reason is None and len(r.passed.split(",")) == r.n_passed


def test_parse_raw_records_matches_python(spark, tables_root):
    lines = brute.load(tables_root, "landed_lines")
    first = lines.groupby("object_id").line_no.min().to_dict()
    want = []
    for r in lines.itertuples():
        try:
            text = bytes(r.raw).decode("utf-8")
            text = text[:-1] if text.endswith("\r") else text
        except UnicodeDecodeError:
            text = None
        cells = None if text is None else brute.cells(text)
        blank = None if text is None else text.strip(" ") == ""
        want.append((r.object_id, r.line_no, text, None if cells is None else tuple(cells),
                     None if cells is None else len(cells), r.line_no == first[r.object_id], blank))
    got = [(r.object_id, r.line_no, r.text, None if r.cells is None else tuple(r.cells), r.n_fields, r.is_header,
            r.is_blank) for r in jobs.parse_raw_records(spark, tables_root).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_expiry_dates_match_python(spark, tables_root):
    import datetime
    raws = set(brute.load(tables_root, "listing_records").expiration_date.tolist())
    want = {}
    for raw in raws:
        raw = None if raw is None or raw != raw else raw
        value, fmt = brute.parse_expiry(raw)
        want[raw] = (value or datetime.date(2050, 12, 30), fmt)
    got = {r.raw: (r.value, r.format_no) for r in jobs.parse_expiration_dates(spark, tables_root).collect()}
    assert got == want


def test_strict_reasons_match_python(spark, tables_root):
    got = {(r.object_id, r.line_no): r.Reject_Reason for r in jobs.strict_reject_reasons(spark, tables_root).collect()}
    assert got == brute.strict_reasons(tables_root)


def test_gate_runs_and_scheduled_counts_match_python(spark, scratch, tables_root):
    want = brute.gate_runs(tables_root)
    verdicts = {r.run_id: r for r in jobs.gate_run(spark, tables_root, out_root=scratch + "/g").collect()}
    runs = {r.run_id: r for r in jobs.scheduled_batch_run(spark, tables_root, out_root=scratch + "/s").collect()}
    got = {k: (v.batch_folder, v.status, v.reason, v.files, v.n_seen, v.n_passed,
               runs[k].accepted_rows, runs[k].rejected_rows) for k, v in verdicts.items()}
    assert got == want


def test_batch_verdict_matches_python(spark, tables_root):
    got = {(r.bucket, r.batch_folder): (r.n_files, r.n_passed, r.status, r.reason, r.passed)
           for r in jobs.batch_verdict(spark, tables_root).collect()}
    assert got == brute.batch_verdicts(tables_root)
