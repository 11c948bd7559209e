"""Spike removal with a centred Hampel filter over each station's whole sample sequence.

Samples are packed into chunks per cell before the shuffle, and the cells are assigned to blocks
with a fixed row count. Each block also receives the neighbouring cells that its window frames
overlap, so the result matches a single pass over the sequence, even across time gaps.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from magnetide.functions.clock import MICROSECOND, MINUTE
from magnetide.functions.hampel import hampel_test
from magnetide.functions.values import all_not_null
from magnetide.operators.lookups import filter_to_cells
from magnetide.operators.ordering import (
    MAX_CELL_ROWS,
    partition_into_cells,
    exclusive_prefix_sum,
)
from magnetide.operators.packed import PointAggregates, pack

DESPIKE_MODES = ("median", "blank", "off")


@dataclass(frozen=True)
class DespikeConfig:
    """Configuration for spike detection and replacement.

    A sample is flagged when it lies more than `n_sigmas` robust deviations from the median of its
    window frame: itself and `half_width` rows on each side. A spike is a flagged sample with no
    flagged neighbour, since consecutive flags indicate a real rapid change. `mode` replaces spikes
    with the local median ("median"), sets them to null ("blank") or leaves them unchanged ("off").
    """

    half_width: int = 9
    n_sigmas: float = 6.0
    mode: str = "median"

    def __post_init__(self) -> None:
        if self.mode not in DESPIKE_MODES:
            raise ValueError(
                f"unknown replace mode {self.mode!r}; choose from {', '.join(DESPIKE_MODES)}"
            )
        if self.half_width < 1 or self.n_sigmas <= 0:
            raise ValueError(
                "the frame's half width and the sigma count must be positive"
            )

    @property
    def reach(self) -> int:
        """Maximum distance, in rows, at which one sample can affect whether another is a spike."""
        return self.half_width + 1

    def flags_like(self, other: DespikeConfig) -> bool:
        return (self.half_width, self.n_sigmas) == (other.half_width, other.n_sigmas)


@dataclass(frozen=True)
class _HampelBlock:
    """Hampel test results for consecutive samples. `own` indexes the block's rows, excluding the overlap."""

    micros: np.ndarray
    x: np.ndarray
    median: np.ndarray
    threshold: np.ndarray
    flagged: np.ndarray
    offset: int
    own: np.ndarray


def _times(micros: np.ndarray, valid_mask: np.ndarray | None = None) -> pa.Array:
    return pa.array(
        micros,
        pa.timestamp("us", "UTC"),
        mask=None if valid_mask is None else ~valid_mask,
    )


def _run_hampel_in_blocks(
    samples: DataFrame,
    keys: Sequence[str],
    config: DespikeConfig,
    block_rows: int,
    build_output: Callable[[_HampelBlock], pa.Table],
    schema: str,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Run the Hampel test on each series in blocks and convert each block to rows with `build_output`."""
    valid_samples = samples.where(all_not_null("ts", "x")).select(*keys, "ts", "x")
    cells = partition_into_cells(
        valid_samples, keys, ["ts", "x"], max_rows=block_rows, counts=counts
    )
    first_block = F.floor(
        F.greatest(F.col("offset") - config.reach, F.lit(0)) / block_rows
    )
    last_block = F.floor(
        (F.col("offset") + F.col("n_rows") - 1 + config.reach) / block_rows
    )
    cell_blocks = cells.sizes.withColumn(
        "offset", exclusive_prefix_sum("n_rows", cells.in_order)
    ).select(
        *cells.id,
        "offset",
        F.explode(F.sequence(first_block, last_block)).alias("block"),
    )
    cell_blocks = cell_blocks.withColumn(
        "offset", F.min("offset").over(Window.partitionBy(*keys, "block"))
    )
    result_schema = StructType(
        [*valid_samples.select(*keys).schema, *StructType.fromDDL(schema)]
    )
    arrow_schema = to_arrow_schema(result_schema)

    def process_block(group: pa.Table) -> pa.Table:
        points = PointAggregates.of_chunks(group["chunk"].to_pylist())
        micros, (x,) = points.micros, points.means()
        order = _argsort_samples(micros, x)
        micros, x = micros[order], x[order]
        offset = group["offset"][0].as_py()
        start = group["block"][0].as_py() * block_rows - offset
        owned_idx = np.arange(start, min(start + block_rows, len(x)))
        hampel_result = hampel_test(x, config.half_width, config.n_sigmas)
        result = build_output(
            _HampelBlock(micros, x, *hampel_result, offset, owned_idx)
        )
        for position, key in enumerate(keys):
            result = result.add_column(
                position, key, pa.repeat(group[key][0], len(result))
            )
        return result.cast(arrow_schema)

    packed = pack(cells.rows, cells.id, "x")
    blocks = filter_to_cells(
        packed, cell_blocks, F.col("slot"), [*keys, "piece"]
    ).groupBy(*keys, "block")
    return blocks.applyInArrow(process_block, result_schema)


def _argsort_samples(micros: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Return indices that sort by time, then value. Only the few tied timestamps need the second key."""
    order = np.argsort(micros, kind="stable")
    equals_next = np.diff(micros[order]) == 0
    tied = np.append(equals_next, False) | np.append(False, equals_next)
    order[tied] = order[tied][np.lexsort((x[order[tied]], micros[order[tied]]))]
    return order


def hampel_filter(
    samples: DataFrame,
    config: DespikeConfig = DespikeConfig(),
    block_rows: int = MAX_CELL_ROWS,
) -> DataFrame:
    """Apply the Hampel test to every non-null sample, numbered by `seq` in order of time and then value.

    Each output row has the `local_median`, the `threshold`, and whether the sample is `flagged` and
    is an isolated `spike`. `x_filtered` replaces every flagged value, isolated or not, with its
    local median.
    """

    def build_sample_rows(block: _HampelBlock) -> pa.Table:
        owned_idx = block.own
        padded_flags = np.pad(block.flagged, 1)
        return pa.table(
            {
                "seq": block.offset + owned_idx + 1,
                "ts": _times(block.micros[owned_idx]),
                "x": block.x[owned_idx],
                "local_median": pa.array(block.median[owned_idx], from_pandas=True),
                "threshold": pa.array(block.threshold[owned_idx], from_pandas=True),
                "flagged": block.flagged[owned_idx],
                "spike": block.flagged[owned_idx]
                & ~padded_flags[owned_idx]
                & ~padded_flags[owned_idx + 2],
            }
        )

    schema = """
        seq bigint, ts timestamp, x double, local_median double, threshold double,
        flagged boolean, spike boolean
    """
    hampel_df = _run_hampel_in_blocks(
        samples, ["station"], config, block_rows, build_sample_rows, schema
    )
    x_filtered = F.when(F.col("flagged"), F.col("local_median")).otherwise(F.col("x"))
    return hampel_df.withColumn("x_filtered", x_filtered)


def despiked_value(config: DespikeConfig) -> Column:
    """Return the value of a `hampel_filter` row with isolated spikes handled according to `config.mode`."""
    replacement_by_mode = {
        "median": F.col("local_median"),
        "blank": F.lit(None),
        "off": F.col("x"),
    }
    return F.when(F.col("spike"), replacement_by_mode[config.mode]).otherwise(
        F.col("x")
    )


def count_spikes(hampel_df: DataFrame) -> DataFrame:
    """Count samples, flagged samples and spikes per station in the output of `hampel_filter`."""
    return hampel_df.groupBy("station").agg(
        F.count("*").alias("n_samples"),
        F.count_if("flagged").alias("n_flagged"),
        F.count_if("spike").alias("n_spikes"),
    )


def minute_parts(
    samples: DataFrame,
    config: DespikeConfig = DespikeConfig(),
    keys: Sequence[str] = ("station",),
    block_rows: int = MAX_CELL_ROWS,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Compute partial aggregates that yield despiked minute means for any mode and time range.

    The unflagged samples of a minute (`ts`) are aggregated into `n` and `x_sum`. Each flagged sample
    gets its own row with its `median`, the first and last minute of its frame (`frame_from`,
    `frame_to`), and the outer frame bounds of any flagged neighbours (`previous_from`, `next_to`).
    From these, `is_spike` can reproduce the result of despiking any range in isolation, so one
    pass over the samples serves the whole history and all overlapping K windows.
    """
    half_width = config.half_width
    micros_per_minute = MINUTE // MICROSECOND

    def aggregate_by_minute(block: _HampelBlock) -> pa.Table:
        minute = block.micros // micros_per_minute * micros_per_minute
        flagged = block.flagged
        unflagged_idx = block.own[~flagged[block.own]]
        flagged_idx = block.own[flagged[block.own]]
        group_starts = np.flatnonzero(
            np.diff(minute[unflagged_idx], prepend=minute[0] - 1)
        )
        minute_sums = {
            "ts": _times(minute[unflagged_idx[group_starts]]),
            "n": np.diff(group_starts, append=len(unflagged_idx)),
            "x_sum": np.add.reduceat(block.x[unflagged_idx], group_starts),
        }
        flagged_rows = {
            "ts": _times(minute[flagged_idx]),
            "n": np.ones(len(flagged_idx), dtype=np.int64),
            "x_sum": block.x[flagged_idx],
            "median": block.median[flagged_idx],
            "frame_from": _times(minute[flagged_idx - half_width]),
            "frame_to": _times(minute[flagged_idx + half_width]),
            "previous_from": _times(
                minute.take(flagged_idx - half_width - 1, mode="clip"),
                flagged[flagged_idx - 1],
            ),
            "next_to": _times(
                minute.take(flagged_idx + half_width + 1, mode="clip"),
                flagged[flagged_idx + 1],
            ),
        }
        return pa.concat_tables(
            [pa.table(minute_sums), pa.table(flagged_rows)], promote_options="default"
        )

    schema = """
        ts timestamp, n bigint, x_sum double, median double, frame_from timestamp,
        frame_to timestamp, previous_from timestamp, next_to timestamp
    """
    return _run_hampel_in_blocks(
        samples, keys, config, block_rows, aggregate_by_minute, schema, counts
    )


def is_spike(minute_range: tuple[Column, Column] | None = None) -> Column:
    """Return whether a row of `minute_parts` is a spike.

    If `minute_range` (first and last minute, inclusive) is given, samples outside it are ignored,
    so a flag counts only if its whole frame lies within the range.
    """

    def in_range(name: str) -> Column:
        return (
            all_not_null(name)
            if minute_range is None
            else all_not_null(name) & F.col(name).between(*minute_range)
        )

    return (
        in_range("frame_from")
        & in_range("frame_to")
        & ~in_range("previous_from")
        & ~in_range("next_to")
    )
