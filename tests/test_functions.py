"""Column functions against hand-worked examples, including awkward values."""

from __future__ import annotations

from datetime import datetime

import csv

import pytest
from pyspark.sql import functions as F

from sluice.functions.csvtext import csv_cells, decode_line
from sluice.functions.dates import parse_dates
from sluice.functions.numbers import digits_ok, digits_to_int, split_lat_lon, truncate_to_int
from sluice.functions.paths import file_stem, stamped_lineage
from sluice.functions.text import clean_name, normalize_header_name
from sluice.presets import LISTING_DATE_FORMATS


def one_col(spark, values, expr, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_clean_name(spark):
    values = ["12 OAK house", " 12 oak", "1st street", "o'NEIL b&b", "123", None, "tab\there", "  padded  "]
    want = ["Oak House", "12 Oak", "St Street", "O'neil B&b", "", None, "Tab\there", "Padded"]
    assert one_col(spark, values, clean_name) == want


def test_normalize_header_name(spark):
    values = [" BEDROOM_limit ", "name_", "BedroomLimit", "﻿﻿Name", "guest limit", "x"]
    want = ["Bedroom Limit", "Name ", "Bedroomlimit", "Name", "Guest Limit", "X"]
    assert one_col(spark, values, normalize_header_name) == want


def test_limits(spark):
    values = ["007", None, "3000000000", "two", "-1", " 2", "2.0", "", "²", "5\n"]
    assert one_col(spark, values, lambda c: digits_to_int(c, 0)) == [7, 0, None, 0, 0, 0, 0, 0, 0, 0]
    assert one_col(spark, values, digits_ok) == [True, True, True, False, False, False, False, True, False, False]


def test_coordinates(spark):
    values = ["(29.96, -90.05)", "(30.5)", "x,200,3", None, "unknown", "POINT (-90.1 29.9)", "(0.0, 0.0)", "(1e1, +2.)"]
    got = one_col(spark, values, lambda c: F.struct(*split_lat_lon(c, 29.95, -90.07)))
    assert [tuple(r) for r in got] == [(29.96, -90.05), (30.5, -90.07), (29.95, 200.0), (29.95, -90.07),
                                       (29.95, -90.07), (29.95, -90.07), (0.0, 0.0), (10.0, 2.0)]


def test_grid(spark):
    values = ["3661234.75", "-12.7", "1e3", "3000000000", "n/a", None, " 42 ", "0x1F", "3.68e6", "+5"]
    got = one_col(spark, values, lambda c: truncate_to_int(c, 3650000))
    assert got == [3661234, -12, 3650000, 3650000, 3650000, 3650000, 42, 3650000, 3650000, 5]


DATE_CASES = [
    ("03/04/2020 10:30:00 PM", "2020-03-04", 1), ("3-4-2020 9:05:00 am", "2020-03-04", 2),
    ("03/04/2020", "2020-04-03", 3), ("  3-4-2020", "2020-04-03", 4), ("03/04/2020 10:30", "2020-04-03", 3),
    ("03/04/2020 13:30:00 PM", "2020-04-03", 3), ("03/04/20", "0020-04-03", 3),
    ("12/25/2020 10:30", "2020-12-25", 5), ("12/25/2020  10:30", "2020-12-25", 5),
    ("12-25-2020 22:30:15", "2020-12-25", 6), ("12/25/2020", None, None), ("2020-04-03", None, None),
    ("31/02/2020", None, None), (" ", None, None), (None, None, None), ("29/02/2024", "2024-02-29", 3),
    ("29/02/2023", None, None), ("12/13/2020 24:00", None, None), ("soon", None, None),
]


def test_parse_dates(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in DATE_CASES], "t string")
    got = parse_dates(df, "t", "p", LISTING_DATE_FORMATS).collect()
    for row, (_, value, fmt) in zip(got, DATE_CASES):
        assert (str(row.p.value) if row.p.value else None, row.p.format_no) == (value, fmt), row.t


def test_lineage(spark):
    values = ["s3://b/validated-files/pass/05012026/weekly batch 5.csv", "s3://b/x/north+east 7.csv", "s3://b/x/a.CSV"]
    assert one_col(spark, values, file_stem) == ["weekly batch 5", "north+east 7", "a.CSV"]
    ts = datetime(2026, 7, 1, 6, 5, 9)
    assert one_col(spark, ["s3://b/x/a.csv"], lambda c: stamped_lineage(file_stem(c), ts)) == ["a_20260701060509"]


# Made-up CSV lines for the test, including broken quoting.
CSV_LINES = ['a,"b,c",d', "", "   ", ",,", '"ab"c"d",x', '"ab""', '"a""', '"ab', '"x""y",z', ' "a,b"',
             'ab"c,d"e', '""', '"a"b"c,d"', '"The ""Blue"" Door",9137 Desire Pl,,x', 'a,"bé",c']


def test_csv_cells_match_python_csv(spark):
    df = spark.createDataFrame([(s,) for s in CSV_LINES], "t string")
    got = [r[0] for r in df.select(csv_cells(F.col("t"))).collect()]
    want = [next(csv.reader([s]), []) for s in CSV_LINES]
    assert got == want


def test_decode_line(spark):
    # Made-up line bytes for the test, two of them deliberately not UTF-8.
    raws = [b"ok\r", b"ok\r\r", b"\xef\xbb\xbfName", b"bad\xe9", b"\xed\xa0\x80", b""]
    df = spark.createDataFrame([(bytearray(r),) for r in raws], "raw binary")
    got = [r[0] for r in df.select(decode_line(F.col("raw"))).collect()]
    assert got == ["ok", "ok\r", "﻿Name", None, None, ""]


@pytest.mark.parametrize("seed", [1, 2])
def test_csv_cells_random_lines(spark, seed):
    import random
    rng = random.Random(seed)
    alphabet = ['a', 'b', ',', '"', ' ', 'é']
    lines = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 12))) for _ in range(300)]
    df = spark.createDataFrame([(s,) for s in lines], "t string")
    got = [r[0] for r in df.select(csv_cells(F.col("t"))).collect()]
    want = [next(csv.reader([s]), []) for s in lines]
    assert got == want
