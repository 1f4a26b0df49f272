"""Row rules: tag each record with the first failing rule's reason.

The standard profile is the production ETL's: a record is rejected when all
mandatory columns are NULL, or when a digit column holds anything but digits.
Rules are plain ``Column`` expressions combined with ``when``, so tagging is
one narrow projection with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.contract import Contract
from sluice.functions.numbers import digits_ok
from sluice.presets import LISTINGS

REASON = "Reject_Reason"


def require_any(cols: list[Column], reason: str) -> tuple[Column, str]:
    """Fails when every column is NULL."""
    return F.coalesce(*cols).isNull(), reason


def require_digits(c: Column, reason: str) -> tuple[Column, str]:
    """Fails for a non-NULL value that is not all ASCII digits."""
    return ~digits_ok(c), reason


def first_failure(rules: list[tuple[Column, str]]) -> Column:
    """The reason of the first failing rule, or NULL."""
    expr = None
    for fails, reason in rules:
        expr = F.when(fails, F.lit(reason)) if expr is None else expr.when(fails, F.lit(reason))
    return expr


def standard_rules(contract: Contract = LISTINGS) -> list[tuple[Column, str]]:
    mandatory = [F.col(contract.column(h)) for h in contract.any_of]
    rules = [require_any(mandatory, contract.reason("missing_mandatory"))]
    rules += [require_digits(F.col(contract.column(h)), reason) for h, reason in contract.digit_checks]
    return rules


def reject_reason(contract: Contract = LISTINGS) -> Column:
    return first_failure(standard_rules(contract))


def tag_reject_reasons(records: DataFrame, contract: Contract = LISTINGS) -> DataFrame:
    """Add ``Reject_Reason``: the first failing standard rule, NULL for an accepted row."""
    return records.withColumn(REASON, reject_reason(contract))


def split_rejects(tagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted and rejected rows; each row lands in exactly one."""
    return tagged.filter(F.col(REASON).isNull()), tagged.filter(F.col(REASON).isNotNull())


def count_split(tagged: DataFrame, keys: list[str]) -> DataFrame:
    """accepted_rows / rejected_rows per key (map-side combined)."""
    accepted = F.col(REASON).isNull()
    return tagged.groupBy(*keys).agg(
        F.count_if(accepted).alias("accepted_rows"),
        F.count_if(~accepted).alias("rejected_rows"),
    )
