"""Header normalisation and comparison with a contract, on header arrays.

Headers are compared as a set of normalised names: order is free, and a
missing, extra or repeated name fails. All work is array expressions on one
row per file.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sluice.contract import Contract
from sluice.functions.text import normalize_header_name
from sluice.presets import LISTINGS


def normalized_names(cells: Column) -> Column:
    return F.transform(cells, normalize_header_name)


def _contract_names(contract: Contract) -> Column:
    return F.array(*[F.lit(h) for h in contract.headers])


def missing_names(names: Column, contract: Contract = LISTINGS) -> Column:
    return F.array_sort(F.array_except(_contract_names(contract), names))


def extra_names(names: Column, contract: Contract = LISTINGS) -> Column:
    return F.array_sort(F.array_except(names, _contract_names(contract)))


def repeated_names(names: Column) -> Column:
    """Names occurring more than once, sorted; O(n log n) via a sorted copy."""
    s = F.array_sort(names)
    dup = F.filter(s, lambda x, i: (i > 0) & (x == F.get(s, i - 1)))
    return F.array_distinct(dup)


def header_matches(names: Column, contract: Contract = LISTINGS) -> Column:
    """Exactly the contract's names, each once, in any order."""
    return ((F.size(missing_names(names, contract)) == 0)
            & (F.size(extra_names(names, contract)) == 0)
            & (F.size(repeated_names(names)) == 0))


def position(names: Column, header: str) -> Column:
    """0-based position of a header name, -1 when absent."""
    return (F.array_position(names, F.lit(header)) - 1).cast("int")
