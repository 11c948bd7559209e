"""Global row numbers and running totals, without moving a table or group to a single partition.

Rows are range-partitioned, sorted and materialized, which keeps their positions stable if an
executor is lost. Only the per-partition subtotals are then accumulated sequentially.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from magnetide.scratch import materialize

# monotonically_increasing_id() stores the row index in the low 33 bits and the partition ID above.
PARTITION_SHIFT = 33


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it does not collide with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def _range_partition_and_sort(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Return each sorted `row` with its partition ID (`part`) and index within it (`place`)."""
    # Salt with the input partition ID: it spreads out tied rows and is stable across task retries.
    salt_col = unique_column_name(df, "origin")
    sorted_df = (
        df.withColumn(salt_col, F.spark_partition_id())
        .repartitionByRange(*order_by, salt_col)
        .sortWithinPartitions(*order_by)
        .drop(salt_col)
        .select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("id"))
    )
    return materialize(sorted_df, "sorted").select(
        "row",
        F.shiftright("id", PARTITION_SHIFT).alias("part"),
        (F.col("id") % (1 << PARTITION_SHIFT)).alias("place"),
    )


def _exclusive_prefix_sum(value: Column, window: Window) -> Column:
    preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(value).over(preceding_rows), F.lit(0))


def _unpack_with_column(
    sorted_df: DataFrame, input_df: DataFrame, output_col: str, value: Column
) -> DataFrame:
    temp_col = unique_column_name(input_df, f"{output_col}_")
    return (
        sorted_df.select("row.*", value.alias(temp_col))
        .drop(output_col)
        .withColumnRenamed(temp_col, output_col)
    )


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a zero-based row number, sorted by `order_by`. Ties are broken arbitrarily."""
    sorted_df = _range_partition_and_sort(df, order_by)
    counts_df = sorted_df.groupBy("part").count()
    offsets_df = counts_df.select(
        "part",
        _exclusive_prefix_sum(F.col("count"), Window.orderBy("part")).alias("start"),
    )
    sorted_df = sorted_df.join(F.broadcast(offsets_df), "part")
    return _unpack_with_column(
        sorted_df, df, output_col, F.col("start") + F.col("place")
    )


def with_running_total(
    df: DataFrame,
    order_by: Sequence[Column | str],
    value_col: str,
    output_col: str,
    per: str | None = None,
) -> DataFrame:
    """Add the inclusive running total of `value_col`, optionally grouped by the `per` column."""
    sorted_df = _range_partition_and_sort(
        df, [per, *order_by] if per else order_by
    ).withColumns(
        {
            "key": F.col("row")[per] if per else F.lit(0),
            "value": F.col("row")[value_col],
        }
    )
    # Only a partition's first key can start in an earlier partition, so each has at most one carry.
    carry_df = (
        sorted_df.groupBy("key", "part")
        .agg(F.sum("value").alias("subtotal"))
        .select(
            F.col("key").alias("carry_key"),
            F.col("part").alias("carry_part"),
            _exclusive_prefix_sum(
                F.col("subtotal"), Window.partitionBy("key").orderBy("part")
            ).alias("carry"),
        )
        .filter(F.col("carry") != 0)
    )
    join_condition = (F.col("part") == F.col("carry_part")) & F.col("key").eqNullSafe(
        F.col("carry_key")
    )
    local_total = F.sum("value").over(
        Window.partitionBy("part", "key").orderBy("place")
    )
    sorted_df = sorted_df.join(F.broadcast(carry_df), join_condition, "left")
    return _unpack_with_column(
        sorted_df, df, output_col, F.coalesce("carry", F.lit(0)) + local_total
    )
