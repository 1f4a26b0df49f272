"""How many other listings lie close to each listing.

Listings are first counted by position, so those of one building are one row. Positions
are grouped into square tiles, each with a margin as wide as the distance, and a tile has no
more positions than its area, however many listings there are. Within a tile nothing is
compared pair by pair: for each column of the grid, the neighbours of a position are a run of
sorted positions, whose sum is the difference of two running totals.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.contract import Contract
from sluice.functions.numbers import digits_to_int, truncated_or_null
from sluice.operators.history import KEYS, dated_rows, known_listings
from sluice.presets import LISTINGS
from sluice.session import saved

TILE = 2000
#: Positions whose neighbours a task looks up at once.
_AT_ONCE = 2000


def current_positions(submissions: DataFrame, contract: Contract = LISTINGS) -> DataFrame:
    """submission_id, x, y, guests of each listing's current row (newest day, then greatest id), if its grid values can be read."""
    gx, gy = (truncated_or_null(F.col(contract.column(h))) for h in contract.grid_headers)
    guests = F.coalesce(digits_to_int(F.col("guest_limit"), contract.limit_default), F.lit(0)).cast("long")
    rows = known_listings(dated_rows(submissions, contract)).select(*KEYS, "batch_date", "submission_id", gx.alias("x"), gy.alias("y"), guests.alias("guests"))
    current = rows.groupBy(*KEYS).agg(F.max(F.struct("batch_date", "submission_id", "x", "y", "guests")).alias("row"))
    return current.select("row.submission_id", "row.x", "row.y", "row.guests").filter("x is not null and y is not null")


def _near_totals(distance: int, side: int):
    """Sum listings and guests within a distance of each position of a tile."""
    height = side + 4 * distance  # so that a run never leaves its column
    columns = np.arange(-distance, distance + 1)
    reach = np.array([math.isqrt(distance * distance - dx * dx) for dx in columns.tolist()])

    def totals(tile: pd.DataFrame) -> pd.DataFrame:
        across, along = (tile[c].to_numpy(np.int64) - tile[f"tile_{c}"].to_numpy(np.int64) * side for c in ("x", "y"))
        place, is_own = (across + distance) * height + along + 2 * distance, tile["own"].to_numpy()
        order = np.argsort(place)
        sums = [np.concatenate([[0], np.cumsum(tile[c].to_numpy(np.int64)[order])]) for c in ("listings", "guests")]
        middle, place = place[is_own], place[order]
        near = np.zeros((2, len(middle)), np.int64)
        for start in range(0, len(middle), _AT_ONCE):
            column = middle[start:start + _AT_ONCE, None] + columns * height
            low, high = np.searchsorted(place, column - reach), np.searchsorted(place, column + reach, "right")
            near[:, start:start + _AT_ONCE] = [(s[high] - s[low]).sum(axis=1) for s in sums]
        own = tile[is_own]
        return pd.DataFrame({"x": own["x"], "y": own["y"], "near_listings": near[0], "near_guests": near[1]})

    return totals


def listing_density(submissions: DataFrame, distance: int = 200, contract: Contract = LISTINGS) -> DataFrame:
    """submission_id, neighbours, nearby_guests: the other listings within a distance of grid units, and their guest limits.

    Distances are compared in whole numbers; listings at one position are neighbours.
    """
    listings = saved(current_positions(submissions, contract), "current_positions")
    positions = listings.groupBy("x", "y").agg(F.count("*").alias("listings"), F.sum("guests").alias("guests"))
    tile = lambda c: F.floor(c / TILE)
    # A position belongs to one tile, and to the margin of those that begin within the distance.
    tiles = lambda c: F.explode(F.sequence(tile(F.col(c).cast("long") - distance), tile(F.col(c).cast("long") + distance)))
    copies = positions.withColumn("tile_x", tiles("x")).withColumn("tile_y", tiles("y"))
    copies = copies.withColumn("own", (F.col("tile_x") == tile(F.col("x"))) & (F.col("tile_y") == tile(F.col("y"))))
    near = copies.groupBy("tile_x", "tile_y").applyInPandas(_near_totals(distance, TILE), "x int, y int, near_listings long, near_guests long")
    return listings.join(saved(near, "near_listings"), ["x", "y"]).select(
        "submission_id", (F.col("near_listings") - 1).alias("neighbours"), (F.col("near_guests") - F.col("guests")).alias("nearby_guests"))
