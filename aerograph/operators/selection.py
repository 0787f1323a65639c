"""Membership in a selected list of places, with a size-checked broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# a selection this small is shipped to every task; a longer one is shuffled
BROADCAST_ROWS = 100_000


def checked_broadcast(small: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``broadcast(small)`` when it has at most ``max_rows`` rows, else ``small`` as is."""
    return F.broadcast(small) if small.limit(max_rows + 1).count() <= max_rows else small


def selection(locations: DataFrame, column: str = "location") -> DataFrame:
    """Distinct, non-null selected names (a name listed twice selects once)."""
    return locations.select(F.col(column).alias("location")).where(F.col("location").isNotNull()).distinct()


def filter_locations(df: DataFrame, locations: DataFrame, column: str = "location") -> DataFrame:
    """Rows whose ``location`` equals a selected name exactly (case, spacing, Unicode form).

    A null location never matches; an empty selection gives no rows.
    """
    kept = df.join(checked_broadcast(selection(locations, column)), "location", "left_semi")
    return kept.select(*df.columns)


def with_watch_position(df: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Inner-join each row to its place's watch-list position (first position of a repeated name)."""
    positions = (watchlist.where(F.col("location").isNotNull())
                 .groupBy("location").agg(F.min("position").alias("watch_position")))
    return df.join(checked_broadcast(positions), "location")
