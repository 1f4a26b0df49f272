"""Decoding stored line bytes and splitting a CSV line into its fields.

A record is one physical line. Fields split on commas outside double quotes;
a field that starts with a quote runs to the matching close quote (a doubled
quote inside stands for one quote) and any text after the close quote up to
the next comma is kept. An unterminated quote runs to the end of the line.
An empty line has no fields; a line of spaces has one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field, in order of preference: quoted (plus any tail), unterminated
# quote to end of line, or plain text. Possessive quantifiers keep a doubled
# quote from being re-read as a close quote followed by a quote.
_FIELD = '"(?:[^"]|"")*+"[^,]*|"(?:[^"]|"")*+\\z|[^,]*'
_FIELDS = ",(" + _FIELD + ")"
_QUOTED_BODY = '^"((?:[^"]|"")*+)"?'
_QUOTED_TAIL = '^"(?:[^"]|"")*+"?([\\s\\S]*)\\z'


def decode_utf8(raw: Column) -> Column:
    """Bytes as a string, NULL when they are not valid UTF-8 (a BOM is valid)."""
    s = raw.cast("string")
    return F.when(F.is_valid_utf8(s), s)


def drop_trailing_cr(text: Column) -> Column:
    return F.regexp_replace(text, "\\r\\z", "")


def decode_line(raw: Column) -> Column:
    """A stored line as text: UTF-8 decoded, one trailing CR removed, NULL if undecodable."""
    return drop_trailing_cr(decode_utf8(raw))


def _unquote(field: Column) -> Column:
    body = F.replace(F.regexp_extract(field, _QUOTED_BODY, 1), F.lit('""'), F.lit('"'))
    tail = F.regexp_extract(field, _QUOTED_TAIL, 1)
    return F.when(field.startswith('"'), F.concat(body, tail)).otherwise(field)


def csv_cells(text: Column) -> Column:
    """The fields of one CSV line as array<string>; NULL text gives NULL."""
    raw_fields = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(_FIELDS), 1)
    cells = F.transform(raw_fields, _unquote)
    return F.when(text == "", F.array().cast("array<string>")).otherwise(cells)
