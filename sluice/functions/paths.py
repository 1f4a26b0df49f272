"""Object keys, file names and lineage ids."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def base_name(path: Column) -> Column:
    """Text after the last '/'."""
    return F.regexp_extract(path, "([^/]*)\\z", 1)


def file_stem(path: Column, suffix: str = ".csv") -> Column:
    """Base name without a final suffix; spaces and '+' stay as they are."""
    return F.regexp_replace(base_name(path), _quote(suffix) + "\\z", "")


def key_segment(key: Column, index: int) -> Column:
    """The 0-based '/'-separated segment of a key (NULL when absent)."""
    return F.get(F.split(key, "/"), index)


def parent_prefix(key: Column) -> Column:
    """Everything up to and including the last '/'."""
    return F.regexp_extract(key, "^(.*/)", 1)


def stamped_lineage(stem: Column, run_ts: datetime) -> Column:
    """'<stem>_<yyyyMMddHHmmss>' for a run timestamp, as its clock shows it in any time zone."""
    return F.concat_ws("_", stem, F.lit(f"{run_ts:%Y%m%d%H%M%S}"))


def storage_url(bucket: Column, key: Column) -> Column:
    return F.concat(F.lit("s3://"), bucket, F.lit("/"), key)


def _quote(s: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in s)
