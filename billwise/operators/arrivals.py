"""Handling of the fact feeds' repeated arrivals.

The hourly feeds deliver some rows twice: exact repeats, and re-deliveries of
an id in a later batch.  Facts count once per id, from the id's earliest
arrival.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from billwise.schemas import ARRIVAL


def earliest_arrival(df: DataFrame, key: str, arrival: str = ARRIVAL) -> DataFrame:
    """One row per ``key``: the row of its earliest ``arrival``.

    Rows that share a key and arrival stamp are copies, so ordering by the
    stamp alone is enough and any copy is the row.  Because the window
    references only the key and the stamp, Catalyst still prunes every
    column the caller does not use from the scan.  ``row_number() ... = 1``
    lets Spark insert a partial group limit before the shuffle, so repeats
    are dropped map-side and only one row per key and partition crosses the
    network.
    """
    w = Window.partitionBy(key).orderBy(F.col(arrival).asc())
    return (df.withColumn("_arrival_rank", F.row_number().over(w))
            .where(F.col("_arrival_rank") == 1)
            .drop("_arrival_rank"))


def stored_rows(df: DataFrame, arrival: str = ARRIVAL) -> DataFrame:
    """The rows as a store keeps them: without the arrival stamp, exact copies once."""
    cols = [c for c in df.columns if c != arrival]
    return df.select(*cols).distinct()
