"""What became of listings over time: their history, lapsed permits, and follow-ups of rejected rows.

Rows are reduced to one for each listing and day before any of these questions is
asked, so a listing that fills a third of all rows has no more work than its number of days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.contract import Contract
from sluice.functions.dates import folder_date, parse_dates
from sluice.functions.numbers import is_digits
from sluice.functions.text import strip_ws
from sluice.operators.linkage import address_key, name_key
from sluice.operators.reports import with_batch
from sluice.operators.rules import REASON, tag_reject_reasons
from sluice.presets import LISTINGS
from sluice.session import saved

#: A listing is known by these keys of its name and address, as received.
KEYS = ("name_key", "address_key")


def dated_rows(submissions: DataFrame, contract: Contract = LISTINGS) -> DataFrame:
    """Submitted rows with their batch date, reject reason and listing keys ('' where there is none); undated rows are left out."""
    # Exploding drops undated rows without a filter, which would read the folder's name anew for each part of the date.
    dated = F.explode(F.array_compact(F.array(folder_date(F.col("batch_folder")))))
    rows = with_batch(tag_reject_reasons(submissions, contract)).withColumn("batch_date", dated)
    keys = [F.coalesce(key(F.col(contract.column(h))), F.lit("")).alias(c) for c, key, h in
            zip(KEYS, (name_key, address_key), (contract.name_header, contract.address_header))]
    return rows.select("*", *keys)


def known_listings(rows: DataFrame) -> DataFrame:
    """Accepted rows of listings with both keys; others may mix several lodgings."""
    return rows.filter(F.col(REASON).isNull() & (F.col("name_key") != "") & (F.col("address_key") != ""))


def _reported_days(submissions: DataFrame, contract: Contract) -> DataFrame:
    """listing_id, day, type, guest_limit, expires_on: what is known of a listing after each day that reports it.

    A day's row has the last value that the day states of each attribute, or else the one known before.
    """
    rows = parse_dates(known_listings(dated_rows(submissions, contract)), contract.column(contract.date_header), "expiry", contract.date_formats)
    kind, guests = strip_ws(F.lower("listing_type")), F.col("guest_limit")
    stated = {"type": F.when(kind != "", kind), "guest_limit": F.when(is_digits(guests), guests.try_cast("int")),
              "expires_on": F.when(F.col("expiry.format_no").isNotNull(), F.col("expiry.value"))}
    last = [F.max_by(value, F.when(value.isNotNull(), F.col("submission_id"))).alias(name) for name, value in stated.items()]
    days = rows.groupBy(*KEYS, F.col("batch_date").alias("day")).agg(F.min("submission_id").alias("first"), *last)
    listing = Window.partitionBy(*KEYS)
    known = [F.last(name, ignorenulls=True).over(listing.orderBy("day")).alias(name) for name in stated]
    return days.select(F.min("first").over(listing).alias("listing_id"), "day", *known)


def listing_history(submissions: DataFrame, contract: Contract = LISTINGS) -> DataFrame:
    """Each state of a listing with the days from which and to which it held; a listing's id is its smallest submission_id."""
    state = F.struct("type", "guest_limit", "expires_on")
    listing = Window.partitionBy("listing_id").orderBy("day")
    days = _reported_days(submissions, contract).withColumn("before", F.lag(state).over(listing))
    changed = days.filter(F.col("before").isNull() | ~state.eqNullSafe(F.col("before")))
    return changed.select("listing_id", F.col("day").alias("valid_from"), F.lead("day").over(listing).alias("valid_to"), "type", "guest_limit", "expires_on")


def lapsed_permits(submissions: DataFrame, contract: Contract = LISTINGS) -> DataFrame:
    """Permits after whose date a listing was still reported, since when, how often, and when a later permit turned up."""
    days = _reported_days(submissions, contract).filter("expires_on is not null")
    listings = days.groupBy("listing_id").agg(F.array_sort(F.collect_list(F.struct("day", "expires_on"))).alias("days"))
    late = F.filter("days", lambda d: d["day"] > d["expires_on"])
    permits = listings.withColumn("late", late).select("*", F.explode(F.array_distinct(F.col("late.expires_on"))).alias("expired_on"))
    permits = permits.withColumn("late", F.filter("late", lambda d: d["expires_on"] == F.col("expired_on"))).withColumn("first_late_day", F.col("late")[0]["day"])
    renewed = F.filter("days", lambda d: (d["day"] > F.col("first_late_day")) & (d["expires_on"] > F.col("expired_on")))
    return permits.select("listing_id", "expired_on", "first_late_day", F.size("late").cast("long").alias("late_days"), F.get(renewed, F.lit(0))["day"].alias("renewed_on"))


def reject_followup(submissions: DataFrame, contract: Contract = LISTINGS) -> DataFrame:
    """Each rejected row with the first later day on which its listing was accepted, and the days until then.

    A row that states neither name nor address has no listing, so nothing fixes it.
    """
    rows = dated_rows(submissions, contract)
    named = (F.col("name_key") != "") | (F.col("address_key") != "")
    accepted = rows.filter(F.col(REASON).isNull() & named).groupBy(*KEYS).agg(F.array_sort(F.collect_set("batch_date")).alias("days"))
    accepted = saved(accepted, "accepted_days")  # one row for each listing, so a hot listing's rejected rows can be split in the join
    rejected = rows.filter(F.col(REASON).isNotNull())
    later = F.get(F.filter("days", lambda day: day > F.col("batch_date")), F.lit(0))
    return (rejected.join(accepted, list(KEYS), "left").withColumn("fixed_on", later)
            .select("submission_id", "batch_date", F.col(REASON).alias("reason"), "fixed_on", F.date_diff("fixed_on", "batch_date").alias("days_open")))
