"""String expressions for headers and listing text.

Everything here returns a ``Column`` built from Spark's built-in functions,
so it runs inside whole-stage codegen with no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that Python's str.strip() treats as whitespace; file headers
# are compared the way a Python gate strips them.
WHITESPACE_CLASS = (
    "[\\t\\n\\x0B\\f\\r\\x1C-\\x20\\x85\\xA0\\u1680\\u2000-\\u200A"
    "\\u2028\\u2029\\u202F\\u205F\\u3000]"
)


def strip_ws(c: Column) -> Column:
    """Remove whitespace (in the broad Unicode sense) at both ends."""
    return F.regexp_replace(c, f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+\\z", "")


def is_blank(c: Column) -> Column:
    """True for NULL, '' or whitespace only."""
    return c.isNull() | F.regexp_like(c, F.lit(f"^{WHITESPACE_CLASS}*\\z"))


def is_space_only(c: Column) -> Column:
    """True for '' or a run of U+0020 spaces (how the CSV reader sees blank lines)."""
    return F.regexp_like(c, F.lit("^ *\\z"))


def title_case(c: Column) -> Column:
    """Lower-case, then upper-case the first character of each space-separated word."""
    return F.initcap(c)


def title_case_after_non_letters(c: Column) -> Column:
    """Title-case where a letter starts a word whenever it follows any non-letter.

    ``initcap`` only starts words after a space, so a space is inserted after
    every non-letter, ``initcap`` runs, and the inserted spaces are removed.
    """
    spaced = F.regexp_replace(c, "(\\P{L})", "$1 ")
    return F.regexp_replace(F.initcap(spaced), "(\\P{L}) ", "$1")


def normalize_header_name(c: Column) -> Column:
    """Header normalisation used by the gate and the ETL.

    Drop leading byte order marks, strip whitespace, title-case, then turn
    '_' into a space. ' BEDROOM_limit ' -> 'Bedroom Limit'; 'name_' -> 'Name '.
    """
    no_bom = F.regexp_replace(c, "^\\x{FEFF}+", "")
    return F.translate(title_case_after_non_letters(strip_ws(no_bom)), "_", " ")


def strip_leading_digits(c: Column) -> Column:
    return F.regexp_replace(c, "^[0-9]+", "")


def clean_name(c: Column) -> Column:
    """Listing name cleaning: leading ASCII digits off, spaces trimmed, words capitalised.

    Digits go before trimming, so ' 12 oak' keeps its digits ('12 Oak').
    """
    return F.initcap(F.trim(strip_leading_digits(c)))


def fill_from(c: Column, other: Column) -> Column:
    return F.coalesce(c, other)


def fill_constant(c: Column, value: str) -> Column:
    return F.coalesce(c, F.lit(value))


def empty_to_null(c: Column) -> Column:
    return F.when(c != "", c)
