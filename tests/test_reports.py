"""Reports on files and records against hand-worked rows, over small tables made up for the test."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from sluice import jobs
from tests.test_files import HEADER
from tests.test_jobs import RECORD_SCHEMA

#: Stored files, some deliberately broken.
FILES = {
    "b/input/05012026/good.csv": [HEADER, "Inn,1 A St,Hotel,1,2,05/01/2026,,,", "Inn,1 A St,Hotel,1,2,05/01/2026,,,", "only,short", ",,Hotel,1,1,,,,", "",
                                  "Inn,2 B St,Hotel,x,1,,,,", "Inn,3 C St,Hotel,1,1,someday,,,"],
    "b/input/05012026/renamed.csv": [" name ,ADDRESS,type,bedroom_limit,Guest Limit,Expiration Date,Location,X,Z", "Inn,1 A St"],
    "b/input/05012026/twice.csv": [HEADER + ",Name", "Inn,1 A St"],
    "c/input/06012026/rejected.csv": [HEADER, "Inn,1 A St,Hotel,x,1,,,,"],
    "c/input/06012026/latin.csv": [b"\xff", HEADER, "Inn,1 A St,Hotel,1,1,,,,"],
    "c/input/06012026/short.csv": [HEADER, "OnlyName"],
    "c/input/06012026/a.txt": [HEADER, "Inn,1 A St,Hotel,1,1,,,,"],
}
GOOD, RENAMED, TWICE, REJECTED, LATIN, SHORT, TEXT = range(1, 8)
A, B = "s3://b/validated-files/pass/05012026/a.csv", "s3://b/validated-files/pass/07012026/b.csv"
RECORDS = [
    (A, "inn", None, None, "1", "1", "03/04/2020", "(1, 2)", "10", "x"),
    (A, "inn", "5 elm st", "hotel", "1", "1", "12/25/2020 10:30", None, None, None),
    (A, "inn", "x", "t", "1", "1", "bad", "(29.95, -90.07)", "1", "2"),
    (A, "12 oak", None, "t", "x", "1", "03/04/2020", None, "1", "2"),
    (B, None, "5 elm st", "t", "x", "1", None, None, "1", "2"),
]


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    objects = [(i, *key.split("/", 1), 1, "e", datetime(2026, 1, 5), None) for i, key in enumerate(FILES, 1)]
    spark.createDataFrame(objects, "object_id long, bucket string, object_key string, size_bytes long, etag string, uploaded_at timestamp_ntz, noticed_at timestamp_ntz").write.parquet(f"{folder}/landed_objects.parquet")
    lines = [(i, n, text if isinstance(text, bytes) else text.encode()) for i, file in enumerate(FILES.values(), 1) for n, text in enumerate(file, 1)]
    spark.createDataFrame(lines, "object_id long, line_no int, raw binary").write.parquet(f"{folder}/landed_lines.parquet")
    spark.createDataFrame(RECORDS, RECORD_SCHEMA).write.parquet(f"{folder}/listing_records.parquet")
    return folder


MISMATCH = "Header mismatch"
EXPECTED = {
    jobs.check_header: {(GOOD, "", "", "", True, None), (RENAMED, "Y", "Z", "", False, MISMATCH), (TWICE, "", "", "Name", False, MISMATCH),
                        (REJECTED, "", "", "", True, None), (SHORT, "", "", "", True, None), (TEXT, "", "", "", True, None)},
    jobs.check_usable_rows: {(GOOD, 5, True, None), (REJECTED, 1, True, None), (SHORT, 0, False, "Missing mandatory fields"), (TEXT, 1, True, None)},
    jobs.header_variants: {(HEADER, 5, HEADER.replace(",", "|"), True), (HEADER + ",Name", 1, HEADER.replace(",", "|") + "|Name", False),
                           (FILES["b/input/05012026/renamed.csv"][0], 1, HEADER.replace(",", "|")[:-1] + "Z", False)},
    jobs.check_batch_schema: {("b", "05012026", 3, False, "renamed.csv,twice.csv"), ("c", "06012026", 3, False, "latin.csv")},
    jobs.gate_failure_reasons_by_day: {("05012026", MISMATCH, 2), ("06012026", "Invalid encoding", 1), ("06012026", "Missing mandatory fields", 1), ("06012026", "Invalid file format", 1)},
    jobs.gate_etl_consistency: {(REJECTED, 1, 1)},
    jobs.field_count_rejects: {(GOOD, 4, 2, "Incomplete record - missing fields"), (SHORT, 2, 1, "Incomplete record - missing fields")},
    jobs.schema_mismatch_rejects: {(RENAMED, 1, "Y", "Z"), (TWICE, 1, "", "")},
    jobs.date_format_mix: {(A, 3, 1), (A, 5, 1), (A, 0, 1)},
    jobs.file_quality_scores: {(A, 3, 1, 1, 2, 1, 1), (B, 0, 0, 0, 0, 0, 0)},
    jobs.ambiguous_date_values: {("03/04/2020", date(2020, 4, 3), date(2020, 3, 4), 2)},
    jobs.daily_volume_trend: {("b", date(2026, 1, 5), 4, 4 / 7, 7.0), ("b", date(2026, 1, 7), 1, 5 / 7, 1.4)},
    jobs.cross_fill_name_address: {("inn", None, "Inn", "inn"), ("inn", "5 elm st", "Inn", "5 Elm St"), ("inn", "x", "Inn", "X"), ("12 oak", None, "Oak", "12 oak"), (None, "5 elm st", "Elm St", "5 Elm St")},
}


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_report(spark, root, job):
    found = [tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in job(spark, root).collect()]
    want = {tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in EXPECTED[job]}
    assert set(found) == want and len(found) == len(want)


def test_normalized_headers(spark, root):
    found = {r.object_id: (r.headers, r.matches) for r in jobs.normalize_file_headers(spark, root).collect()}
    assert set(found) == {GOOD, RENAMED, TWICE, REJECTED, SHORT, TEXT}
    assert found[RENAMED] == ([*HEADER.split(",")[:-1], "Z"], False) and found[GOOD] == (HEADER.split(","), True)


def test_strict_run(spark, root, scratch):
    found = {tuple(r) for r in jobs.strict_etl_run(spark, root, datetime(2026, 7, 1, 6), scratch).collect()}
    # accepted, duplicate, schema mismatch, incomplete, missing mandatory, invalid limit, invalid date
    assert found == {(GOOD, 1, 1, 0, 1, 1, 1, 1), (RENAMED, 0, 0, 1, 0, 0, 0, 0), (TWICE, 0, 0, 1, 0, 0, 0, 0), (REJECTED, 0, 0, 0, 0, 0, 1, 0), (SHORT, 0, 0, 0, 1, 0, 0, 0)}
    written = spark.table("strict_accepted_listings").collect()
    assert [(r.Name, r.Address, r.Data_Lineage_ID) for r in written] == [("Inn", "1 A St", "good_20260701060000")]


def test_registered_tables_hold_the_outputs(spark, root, scratch):
    found = {tuple(r) for r in jobs.register_output_tables(spark, root, scratch).collect()}
    assert found == {("accepted_listings", "b", "05012026", 3), ("rejected_listings", "b", "05012026", 1), ("rejected_listings", "b", "07012026", 1)}
