"""Current table of listings: each batch's accepted rows upserted, newest batch winning.

A listing is identified by its name and address keys (see ``linkage``). The
merge is a grouped ``max_by`` over (batch date, source file, values), which
combines map-side, so a listing that appears in every batch never gathers
its versions in one task. Merging batch by batch (``merge_snapshot``) gives
the same table as ``listing_snapshot`` over all batches at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.contract import Contract
from sluice.functions.dates import folder_date
from sluice.operators.cleaning import accepted_listings
from sluice.operators.linkage import with_listing_key
from sluice.operators.reports import with_batch
from sluice.operators.rules import tag_reject_reasons
from sluice.presets import LISTINGS

KEY = ("name_key", "address_key")


def snapshot_rows(records: DataFrame, contract: Contract = LISTINGS) -> DataFrame:
    """Accepted, cleaned rows with their batch date and listing key."""
    tagged = with_batch(tag_reject_reasons(records, contract))
    rows = accepted_listings(tagged, contract, keep=("bucket", "batch_folder", "source_file"))
    rows = rows.withColumn("batch_date", folder_date(F.col("batch_folder")))
    return with_listing_key(rows, F.col(contract.name_header), F.col(contract.address_header))


def merge_snapshot(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert: per listing key keep the row of the newest batch (ties: greater source, then values)."""
    both = current.unionByName(incoming)
    values = [c for c in both.columns if c not in KEY]
    order = F.struct("batch_date", "source_file", *[F.col(c) for c in values if c not in ("batch_date", "source_file")])
    return (both.groupBy(*KEY)
            .agg(F.max_by(F.struct(*values), order).alias("v"))
            .select(*KEY, "v.*"))


def listing_snapshot(records: DataFrame, contract: Contract = LISTINGS) -> DataFrame:
    rows = snapshot_rows(records, contract)
    return merge_snapshot(rows.limit(0), rows)
