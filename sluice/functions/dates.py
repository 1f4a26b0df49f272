"""Lenient multi-format date reading, first matching format wins.

A format is a pattern such as ``MM/dd/yyyy hh:mm:ss a``. It matches when it
reads a prefix of the text: numeric fields take one or more digits and may be
preceded by spaces or tabs, separators and the single space must be present,
the year is taken literally ('20' is year 20), ``hh`` is 1-12, ``HH`` 0-23,
minutes and seconds 0-59, ``a`` is AM/PM in any case, and the date must exist
in the proleptic Gregorian calendar (years 1-9999). Whatever follows the
matched prefix is ignored. This is how a lenient legacy date parser reads such
text, expressed with regular expressions and date arithmetic so that it does
not depend on the session's parser policy or ANSI setting.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_NUMBER = "[ \\t]*([0-9]+)"
_TOKENS = re.compile(r"yyyy|MM|dd|hh|HH|mm|ss|a")
_ROLE = {"yyyy": "year", "MM": "month", "dd": "day", "hh": "hour12", "HH": "hour24",
         "mm": "minute", "ss": "second", "a": "ampm"}


@dataclass(frozen=True)
class DateFormat:
    """A date pattern compiled to an anchored regex and the role of each group."""

    pattern: str
    regex: str
    roles: tuple[str, ...]

    @staticmethod
    def of(pattern: str) -> "DateFormat":
        parts, roles, pos = ["^"], [], 0
        for m in _TOKENS.finditer(pattern):
            parts.append(re.escape(pattern[pos:m.start()]))
            tok = m.group(0)
            parts.append("([aApP][mM])" if tok == "a" else _NUMBER)
            roles.append(_ROLE[tok])
            pos = m.end()
        parts.append(re.escape(pattern[pos:]))
        return DateFormat(pattern, "".join(parts), tuple(roles))


def _between(c: Column, lo: int, hi: int) -> Column:
    return c.isNotNull() & (c >= lo) & (c <= hi)


def _days_in_month(year: Column, month: Column) -> Column:
    leap = ((year % 4 == 0) & (year % 100 != 0)) | (year % 400 == 0)
    return (F.when(month == 2, F.when(leap, 29).otherwise(28))
            .when(month.isin(4, 6, 9, 11), 30)
            .otherwise(31))


def _candidate_sql(nums: str, fmt: DateFormat) -> str:
    """SQL for the date one format reads, given the numbers of its matched prefix (pattern order)."""
    numeric = [r for r in fmt.roles if r != "ampm"]
    v = {role: f"try_cast(get({nums}, {i}) AS INT)" for i, role in enumerate(numeric)}
    y, m, d = v["year"], v["month"], v["day"]
    leap = f"(({y} % 4 = 0 AND {y} % 100 <> 0) OR {y} % 400 = 0)"
    dim = f"CASE WHEN {m} = 2 THEN CASE WHEN {leap} THEN 29 ELSE 28 END WHEN {m} IN (4, 6, 9, 11) THEN 30 ELSE 31 END"
    ok = [f"size({nums}) = {len(numeric)}", f"{y} BETWEEN 1 AND 9999", f"{m} BETWEEN 1 AND 12",
          f"{d} BETWEEN 1 AND {dim}"]
    ranges = {"hour12": (1, 12), "hour24": (0, 23), "minute": (0, 59), "second": (0, 59)}
    ok += [f"{v[r]} BETWEEN {lo} AND {hi}" for r, (lo, hi) in ranges.items() if r in v]
    return f"CASE WHEN {' AND '.join(ok)} THEN make_date({y}, {m}, {d}) END"


def parse_dates(df: DataFrame, text: str, out: str, patterns: tuple[str, ...]) -> DataFrame:
    """Add ``out`` = struct<value: date, format_no: int>, the first pattern that reads ``text``.

    Done in staged projections (matched prefix per format, its numbers, the
    candidate date, the first candidate), so each regular expression runs
    once per row and format.
    """
    formats = [DateFormat.of(p) for p in patterns]
    k = range(len(formats))
    pre, nums, cand = ([f"_{out}_{tag}{i}" for i in k] for tag in ("m", "n", "c"))
    staged = df.select("*", *[F.regexp_extract(F.col(text), f.regex, 0).alias(c) for f, c in zip(formats, pre)])
    staged = staged.select("*", *[F.regexp_extract_all(F.col(m), F.lit("[0-9]+"), 0).alias(n)
                                  for m, n in zip(pre, nums)])
    staged = staged.select("*", *[F.expr(_candidate_sql(n, f)).alias(c) for n, f, c in zip(nums, formats, cand)])
    found = ", ".join(f"CASE WHEN {c} IS NOT NULL THEN named_struct('value', {c}, 'format_no', {i + 1}) END"
                      for i, c in enumerate(cand))
    none = "named_struct('value', CAST(NULL AS DATE), 'format_no', CAST(NULL AS INT))"
    keep = [F.col(c) for c in df.columns]
    return staged.select(*keep, F.expr(f"coalesce({found}, {none})").alias(out))


def date_or_default(parsed: Column, default: str) -> Column:
    """A parsed date (from ``parse_dates``), or the default for NULL, blank or unreadable text."""
    return F.coalesce(parsed["value"], F.lit(default).cast("date"))


def folder_date(folder: Column) -> Column:
    """A ``ddMMyyyy`` batch folder name as a date; NULL unless it is 8 digits naming a real day."""
    d = F.substring(folder, 1, 2).try_cast("int")
    m = F.substring(folder, 3, 2).try_cast("int")
    y = F.substring(folder, 5, 4).try_cast("int")
    ok = (F.regexp_like(folder, F.lit("^[0-9]{8}\\z")) & _between(y, 1, 9999) & _between(m, 1, 12)
          & _between(d, 1, 31) & (d <= _days_in_month(y, m)))
    return F.when(ok, F.make_date(F.when(ok, y).otherwise(1), F.when(ok, m).otherwise(1),
                                  F.when(ok, d).otherwise(1)))


def date_folder(ts: Column) -> Column:
    """The ``ddMMyyyy`` folder name of a timestamp's date."""
    return F.date_format(ts, "ddMMyyyy")
