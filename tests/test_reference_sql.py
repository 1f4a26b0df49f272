"""Each query with reference SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import os
from datetime import date, datetime

import duckdb
import pytest

from sluice import jobs
from sluice.operators.sql import reference_sql
from sluice.sources.tables import TABLES
from tests.helpers import rows_of, tuples

SQL = reference_sql()
#: What the statements take for granted.
ARGUMENTS = {"select_batch_objects": {"from_date": date(2026, 1, 1), "to_date": date(2026, 6, 30)},
             "stamped_lineage_ids": {"run_ts": datetime(2026, 7, 1, 6)}}


def duck(root: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(root, t + '.parquet')}')")
    cur = con.execute(sql)
    return cur.fetchall(), [d[0] for d in cur.description]


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, tables_root, name):
    got = getattr(jobs, name)(spark, tables_root, **ARGUMENTS.get(name, {}))
    want, cols = duck(tables_root, SQL[name])
    assert got.columns == cols
    assert rows_of(got) == tuples(want)
