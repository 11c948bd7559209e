"""Order-dependent operations on time series that are too large for a single task.

No window here is partitioned over all of a station's samples. Rows are sorted within small cells,
and anything that crosses a cell boundary is computed on a summary table with one row per cell.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from magnetide.functions.clock import HOUR, MINUTE, SECOND, to_utc_date, to_time_slot
from magnetide.functions.values import all_not_null
from magnetide.operators.lookups import broadcast_if_small
from magnetide.operators.periods import TimeRanges
from magnetide.scratch import materialize

CELL_WIDTH = 15 * MINUTE
MAX_CELL_ROWS = 250_000
_GRID_CHUNK = 4096


def range_partition_and_sort(
    rows: DataFrame, order_by: Sequence[str], num_partitions: int | None = None
) -> DataFrame:
    """Range-partition and sort rows, using the input partition ID to spread identical keys."""
    range_cols = [*order_by, F.spark_partition_id()]
    partitioned = (
        rows.repartitionByRange(num_partitions, *range_cols)
        if num_partitions
        else rows.repartitionByRange(*range_cols)
    )
    return partitioned.sortWithinPartitions(*order_by)


def repartition_across_cores(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all cores, for small inputs whose per-row cost Spark cannot estimate."""
    return rows.repartition(
        2 * rows.sparkSession.sparkContext.defaultParallelism, *keys
    )


def row_index_in_partition() -> Column:
    """Return the 0-based index in the partition: the low 33 bits of the monotonic row ID."""
    return F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)


def exclusive_prefix_sum(value: Column | str, window: WindowSpec) -> Column:
    """Sum `value` over the preceding rows of an ordered window; 0 for the first row."""
    preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(value).over(preceding_rows), F.lit(0))


def top_n_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank: str = "rank",
) -> DataFrame:
    """Return the first `limit` rows per key, ranked from 1.

    Spark pushes the limit down ahead of the shuffle.
    """
    if limit < 1:
        raise ValueError(f"the number of rows must be positive, not {limit}")
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn(rank, row_number).filter(F.col(rank) <= limit)


@dataclass(frozen=True)
class CellPartitioning:
    """Series split into consecutive cells of bounded size, ordered by `slot` and then `piece`."""

    rows: DataFrame
    sizes: DataFrame
    keys: tuple[str, ...]

    @property
    def id(self) -> list[str]:
        """The cell's key columns. Spark sorts fastest with the highest-cardinality column first."""
        return ["slot", *self.keys, "piece"]

    @property
    def in_order(self) -> WindowSpec:
        """An ordered window over the cells of each series, for use on `sizes`."""
        return Window.partitionBy(*self.keys).orderBy("slot", "piece")


def partition_into_cells(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *aggregations: Column,
    width: timedelta = CELL_WIDTH,
    condense: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    max_rows: int = MAX_CELL_ROWS,
    counts: DataFrame | None = None,
) -> CellPartitioning:
    """Split each series into cells of at most `max_rows` rows, regardless of skew.

    A cell is normally one `width`-long slot of the time column `order_by[0]`, which is assigned
    without a shuffle. An oversized slot, caused by a high-frequency logger, a stuck clock or many
    duplicates, is passed through `condense`, range-partitioned, sorted and split into pieces.
    `sizes` holds each cell's `n_rows` and `aggregations`. Passing precomputed `counts` (the
    `n_rows` of every slot) saves a pass over the rows.
    """
    slot_keys = ["slot", *keys]

    def with_slot(df: DataFrame) -> DataFrame:
        return df.select(*rows.columns, to_time_slot(order_by[0], width).alias("slot"))

    def aggregate_cells(cells: DataFrame) -> DataFrame:
        return cells.groupBy(*slot_keys, "piece").agg(
            F.count("*").alias("n_rows"), *aggregations
        )

    default_piece = F.lit(0).cast("long").alias("piece")
    slotted_rows = with_slot(rows).select("*", default_piece)
    if counts is None:
        sizes = materialize(aggregate_cells(slotted_rows), "cell-sizes")
    else:
        sizes = counts.select(*slot_keys, default_piece, "n_rows")
    skewed_slots = sizes.filter(F.col("n_rows") > max_rows).select(*slot_keys)
    if skewed_slots.isEmpty():
        return CellPartitioning(slotted_rows, sizes, tuple(keys))

    skewed_slots = materialize(skewed_slots, "crowded-slots")
    skewed_rows = with_slot(
        condense(slotted_rows.join(skewed_slots, slot_keys, "left_semi"))
    )
    piece_id = F.call_function("div", F.monotonically_increasing_id(), F.lit(max_rows))
    split_rows = range_partition_and_sort(skewed_rows, [*keys, *order_by]).withColumn(
        "piece", piece_id
    )
    split_rows = materialize(split_rows, "cell-pieces")
    return CellPartitioning(
        slotted_rows.join(skewed_slots, slot_keys, "left_anti").unionByName(split_rows),
        sizes.filter(F.col("n_rows") <= max_rows).unionByName(
            aggregate_cells(split_rows)
        ),
        tuple(keys),
    )


def get_latest_rows(
    rows: DataFrame, n: int, time_col: str = "ts", ties: Sequence[str] = ()
) -> DataFrame:
    """Return the latest `n` rows per station, breaking ties by the `ties` columns descending.

    Hourly counts identify the hours that contain those rows, however old they are. Only those
    hours are read in full.
    """
    hour_keys = ["slot", "station"]
    slot = to_time_slot(time_col, HOUR).alias("slot")
    newer_count = exclusive_prefix_sum(
        "count", Window.partitionBy("station").orderBy(F.desc("slot"))
    )
    hours = (
        rows.groupBy(slot, "station")
        .count()
        .select(*hour_keys, newer_count.alias("newer"))
    )
    hours = broadcast_if_small(
        materialize(hours.filter(F.col("newer") < n), "newest-hours")
    )
    recent = (
        TimeRanges.of(hours, HOUR)
        .select(rows, time_col)
        .withColumn("slot", slot)
        .join(hours, hour_keys)
    )
    ranked = top_n_per_key(
        recent, hour_keys, [F.desc(name) for name in (time_col, *ties)], n
    )
    return ranked.filter(F.col("newer") + F.col("rank") <= n).select(*rows.columns)


def get_latest_complete_rows(
    rows: DataFrame, n: int, value_cols: Sequence[str]
) -> DataFrame:
    """Return the latest `n` rows per station with non-null `ts` and `value_cols`.

    `value_cols` also break ties. Nearly all rows are complete, so the latest `2 * n` rows are
    fetched first, since locating them reads no value columns. Older data is searched only for
    stations with too few complete rows among them.
    """
    timestamped = rows.filter(all_not_null("ts"))
    is_complete = all_not_null(*value_cols)
    latest = materialize(
        get_latest_rows(timestamped, 2 * n, ties=value_cols), "newest-rows"
    )
    needs_fallback = (F.count("*") == 2 * n) & (F.count_if(is_complete) < n)
    fallback_stations = (
        latest.groupBy("station").agg(needs_fallback.alias("short")).filter("short")
    )
    if not fallback_stations.isEmpty():
        fallback_rows = get_latest_rows(
            timestamped.filter(is_complete).join(
                fallback_stations, "station", "left_semi"
            ),
            n,
            ties=value_cols,
        )
        latest = latest.join(fallback_stations, "station", "left_anti").unionByName(
            fallback_rows
        )
    order_by = [F.desc(name) for name in ("ts", *value_cols)]
    return top_n_per_key(latest.filter(is_complete), ["station"], order_by, n).select(
        *rows.columns
    )


def with_lead_columns(rows: DataFrame, *columns: str) -> DataFrame:
    """Add `day`, plus `next_ts` and `next_<column>` from the station's next row.

    Intended for series with at most one row per station and minute. Each day is a separate window
    partition, padded with a copy of the first row of the next non-empty day.
    """
    daily = rows.withColumn("day", to_utc_date("ts"))
    first_rows = daily.groupBy("station", "day").agg(
        F.min("ts").alias("ts"), *(F.min_by(name, "ts").alias(name) for name in columns)
    )
    previous_day = F.lag("day").over(Window.partitionBy("station").orderBy("day"))
    boundary_rows = first_rows.withColumns(
        {"day": previous_day, "borrowed": F.lit(True)}
    )
    day_window = Window.partitionBy("day", "station").orderBy("ts")
    return (
        daily.unionByName(boundary_rows.dropna(subset="day"), allowMissingColumns=True)
        .withColumns(
            {f"next_{name}": F.lead(name).over(day_window) for name in ("ts", *columns)}
        )
        .filter(F.col("borrowed").isNull())
        .drop("borrowed")
    )


def count_rows_to_marked_cell(keys: Sequence[str], is_marked: Column) -> Column:
    """Count the rows between each cell and the nearest marked cell.

    Applies to a table of cells with `slot` and `n_rows`. The count excludes both cells, so it is 0
    for a marked cell and its neighbours. It is null for a series with no marked cell.
    """
    series_window = Window.partitionBy(*keys)

    def count_rows_since_marked(window: WindowSpec) -> Column:
        row_offset = exclusive_prefix_sum("n_rows", window)
        return row_offset - F.max(F.when(is_marked, row_offset + F.col("n_rows"))).over(
            window
        )

    min_distance = F.least(
        count_rows_since_marked(series_window.orderBy("slot")),
        count_rows_since_marked(series_window.orderBy(F.desc("slot"))),
    )
    return F.when(is_marked, 0).otherwise(min_distance)


def build_time_grid(spans: DataFrame, step: timedelta, name: str = "ts") -> DataFrame:
    """Generate a timestamp every `step` from each station's `start` to its `end`, inclusive.

    Long spans are chunked and repartitioned first, so no single task explodes a whole history.
    """
    step_seconds = step // SECOND
    start = F.unix_seconds("start")
    end = F.unix_seconds("end")
    chunks = spans.filter(start <= end).select(
        "station",
        "end",
        F.explode(F.sequence(start, end, F.lit(step_seconds * _GRID_CHUNK))).alias(
            "chunk"
        ),
    )
    chunk_end = F.least(end, F.col("chunk") + step_seconds * (_GRID_CHUNK - 1))
    return (
        chunks.repartition("station", "chunk")
        .select(
            "station",
            F.explode(F.sequence("chunk", chunk_end, F.lit(step_seconds))).alias(name),
        )
        .withColumn(name, F.timestamp_seconds(name))
    )
