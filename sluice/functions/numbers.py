"""Number reading for limits, coordinates and grid values.

Every conversion is guarded by a regular expression and uses ``try_cast``,
so malformed text yields the documented default instead of an error under
ANSI mode, and never depends on the looser rules of a plain cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sluice.functions.text import WHITESPACE_CLASS, strip_ws

_DIGITS_OR_EMPTY = "^[0-9]*\\z"
_DIGITS = "^[0-9]+\\z"
_DECIMAL = "^[+-]?(?:[0-9]+(?:\\.[0-9]*)?|\\.[0-9]+)(?:[eE][+-]?[0-9]+)?\\z"
_TRUNCATABLE = f"^{WHITESPACE_CLASS}*([+-]?[0-9]+)(?:\\.[0-9]+)?{WHITESPACE_CLASS}*\\z"


def digits_ok(c: Column) -> Column:
    """Limit validation: NULL passes, otherwise only ASCII digits (the empty string passes)."""
    return c.isNull() | F.regexp_like(c, F.lit(_DIGITS_OR_EMPTY))


def is_digits(c: Column) -> Column:
    """One or more ASCII digits and nothing else."""
    return F.coalesce(F.regexp_like(c, F.lit(_DIGITS)), F.lit(False))


def digits_to_int(c: Column, default: int) -> Column:
    """Digits become an int (NULL when they overflow); anything else the default."""
    return F.when(is_digits(c), c.try_cast("int")).otherwise(F.lit(default))


def decimal_or_null(c: Column) -> Column:
    """A decimal number (optional sign and exponent, surrounding whitespace allowed) as double."""
    s = strip_ws(c)
    return F.when(F.regexp_like(s, F.lit(_DECIMAL)), s.try_cast("double"))


def split_lat_lon(c: Column, lat_default: float, lon_default: float) -> tuple[Column, Column]:
    """'(lat, lon)' text to two doubles, each falling back to its own default."""
    parts = F.split(F.regexp_replace(c, "[()]", ""), ",")
    lat = F.coalesce(decimal_or_null(F.get(parts, 0)), F.lit(lat_default))
    lon = F.coalesce(decimal_or_null(F.get(parts, 1)), F.lit(lon_default))
    return lat, lon


def truncated_or_null(c: Column) -> Column:
    """Plain decimal text truncated toward zero to an int; NULL for anything else or overflow."""
    whole = F.regexp_extract(c, _TRUNCATABLE, 1)
    return F.when(F.regexp_like(c, F.lit(_TRUNCATABLE)), whole.try_cast("int"))


def truncate_to_int(c: Column, default: int) -> Column:
    """Plain decimal text truncated toward zero to an int; anything else, or overflow, the default."""
    return F.coalesce(truncated_or_null(c), F.lit(default))
