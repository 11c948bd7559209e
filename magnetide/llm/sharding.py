"""Deterministic shuffle into equal-sized shards, using a Feistel permutation of global row numbers.

Only built-in DataFrame functions are used.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from magnetide.llm.ordering import with_global_row_number

FEISTEL_ROUNDS = 6


def _integer_divide(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def _feistel_permute(index: Column, radix: int, seed: int) -> Column:
    """Apply a seeded permutation of 0 .. radix^2 - 1 to the two base-`radix` digits of `index`."""

    def make_state(high: Column, low: Column) -> Column:
        return F.struct(high.alias("high"), low.alias("low"))

    def apply_round(state: Column, round_key: Column) -> Column:
        round_hash = F.pmod(
            F.xxhash64(F.lit(seed), round_key, state["low"]), F.lit(radix)
        )
        return make_state(state["low"], (state["high"] + round_hash) % radix)

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(FEISTEL_ROUNDS)),
        make_state(_integer_divide(index, radix), index % radix),
        apply_round,
        lambda state: state["high"] * radix + state["low"],
    )


def permute(index: Column, count: int, seed: int = 0) -> Column:
    """Map `index` to its position in a seeded permutation of 0 .. count - 1.

    The cipher's domain is `count` rounded up to a perfect square, so out-of-range results are
    permuted again until they are in range (cycle walking). Fewer than 2 * sqrt(count) values are
    out of range, which bounds both the number of walks and their length: every walk terminates, and
    the amortized cost is a few steps per row.
    """
    radix = isqrt(max(count, 1) - 1) + 1
    permuted = _feistel_permute(index.cast("long"), radix, seed)
    cycle_walked = F.aggregate(
        F.array_repeat(permuted, radix * radix - count),
        permuted,
        lambda acc, _: F.when(acc < count, acc).otherwise(
            _feistel_permute(acc, radix, seed)
        ),
    )
    return F.when(permuted < count, permuted).otherwise(cycle_walked)


def assign_shards(
    df: DataFrame,
    shards: int,
    seed: int = 0,
    key_col: str = "doc_id",
    content_cols: Sequence[str] = ("text",),
) -> DataFrame:
    """Add `shard` and a consecutive `slot` within each shard. Shard sizes differ by at most one.

    Rows are numbered by `key_col`, nulls first, and then by a hash of `content_cols`, so the result
    does not depend on input partitioning. All rows are kept, and duplicates each get their own
    slot. An empty input returns an empty result.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    tiebreaker = F.xxhash64(*content_cols, *map(F.isnull, content_cols))
    numbered_df = with_global_row_number(df, [key_col, tiebreaker], "slot")
    shuffled_df = numbered_df.withColumn(
        "slot", permute(F.col("slot"), numbered_df.count(), seed)
    )
    return shuffled_df.withColumns(
        {
            "shard": (F.col("slot") % shards).cast("int"),
            "slot": _integer_divide(F.col("slot"), shards),
        }
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet to a new directory, partitioned by shard, with file names in slot order.

    A large shard is written by multiple tasks, depending on its size.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
