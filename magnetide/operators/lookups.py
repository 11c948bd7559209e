"""Broadcast joins with small lookup tables, which avoid shuffling the raw rows.

A table is broadcast only after its row count is checked. Above the limit, it falls back to a shuffle join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from magnetide.scratch import materialize

MAX_BROADCAST_ROWS = 300_000


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table of narrow rows, unless it exceeds `MAX_BROADCAST_ROWS`."""
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def prune_stations_for_join(rows: DataFrame, stations: DataFrame) -> DataFrame:
    """Return the stations table for a join, pruned to the stations in `rows` if too large to broadcast."""
    if stations.count() <= MAX_BROADCAST_ROWS:
        return F.broadcast(stations)
    referenced_stations = stations.join(
        rows.select("station").distinct(), "station", "left_semi"
    )
    return broadcast_if_small(materialize(referenced_stations, "stations"))


def filter_to_cells(
    rows: DataFrame, cells: DataFrame, slot: Column, keys: Sequence[str] = ("station",)
) -> DataFrame:
    """Keep the rows that match `cells` on `keys` and `slot`, adding any other columns of `cells`.

    The cells are encoded as bitmasks of 64 consecutive slots to keep the lookup table small.
    """

    def word_index(slot_col: Column) -> Column:
        return F.shiftright(slot_col.cast("long"), 6).alias("word")

    def slot_bit(slot_col: Column) -> Column:
        bit_position = slot_col.bitwiseAND(63).cast("int")
        return F.call_function("shiftleft", F.lit(1).cast("long"), bit_position)

    cells_by_word = cells.groupBy(
        *cells.drop("slot").columns, word_index(F.col("slot"))
    )
    masks = materialize(
        cells_by_word.agg(F.bit_or(slot_bit(F.col("slot"))).alias("mask")), "cell-masks"
    )
    return (
        rows.select("*", word_index(slot))
        .join(broadcast_if_small(masks), [*keys, "word"])
        .filter(F.col("mask").bitwiseAND(slot_bit(slot)) != 0)
        .select(*rows.columns, *cells.drop(*keys, "slot").columns)
    )
