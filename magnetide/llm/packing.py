"""Best-fit bin packing of pieces into sequences, planned from a histogram of piece lengths.

Identically filled sequences are interchangeable, so the plan tracks them as a single range of
sequence IDs. Each length splits or creates at most a few ranges, so the plan's size depends on the
capacity rather than on the number of pieces. The result is equivalent to running
best-fit-decreasing one piece at a time.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from magnetide.llm.ordering import with_global_row_number, unique_column_name
from magnetide.scratch import materialize


class SlotAllocation(NamedTuple):
    """Slots for the pieces of a given `length` with ranks in [`first_rank`, `end_rank`).

    Consecutive sequences from `first_sequence` each hold up to `per_sequence` of these pieces,
    starting at `offset`.
    """

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    per_sequence: int
    offset: int


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[SlotAllocation]:
    """Allocate pieces longest first, each to the sequence with the least free space that fits."""
    plan: list[SlotAllocation] = []
    open_ranges: list[tuple[int, int, int]] = (
        []
    )  # (free space, first sequence ID, sequence count)
    next_sequence_id = 0
    for length, n_pieces in sorted(histogram.items(), reverse=True):
        rank = 0
        while rank < n_pieces:
            best_fit_index = bisect_left(open_ranges, (length,))
            if best_fit_index < len(open_ranges):
                free_space, first_sequence, n_sequences = open_ranges.pop(
                    best_fit_index
                )
            else:
                free_space = capacity
                first_sequence = next_sequence_id
                n_sequences = -((rank - n_pieces) // (capacity // length))
                next_sequence_id += n_sequences
            per_sequence = free_space // length
            n_allocated = min(n_pieces - rank, per_sequence * n_sequences)
            plan.append(
                SlotAllocation(
                    length,
                    rank,
                    rank + n_allocated,
                    first_sequence,
                    per_sequence,
                    capacity - free_space,
                )
            )
            rank += n_allocated

            n_full, remainder = divmod(n_allocated, per_sequence)
            n_partial = int(remainder > 0)
            for n_added, range_size in (
                (per_sequence, n_full),
                (remainder, n_partial),
                (0, n_sequences - n_full - n_partial),
            ):
                if range_size and free_space > n_added * length:
                    insort(
                        open_ranges,
                        (free_space - n_added * length, first_sequence, range_size),
                    )
                first_sequence += range_size
    return plan


def pack_pieces(pieces_df: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset`, with no gaps between pieces.

    `pieces_df` must have doc_id, piece and length columns. Pieces of equal length are assigned
    slots in order of doc_id (nulls first), then piece. Duplicate rows each get their own slot, and
    empty input returns an empty DataFrame. Rows whose length is null or outside [1, `capacity`]
    cannot be packed and get a null `sequence_id` and `offset`.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    pieces_df = materialize(pieces_df, "pieces")
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    length_counts = pieces_df.groupBy(valid_length).count().collect()
    histogram = {length: count for length, count in length_counts if length is not None}

    # Derive per-length ranks from one global row number (shortest first), which avoids shuffling
    # all pieces of a common length to a single partition.
    rank_offsets, cumulative_count = {}, 0
    for length in sorted(histogram):
        rank_offsets[length], cumulative_count = (
            cumulative_count,
            cumulative_count + histogram[length],
        )
    allocations = plan_slots(histogram, capacity)
    plan_table = pa.Table.from_pylist(
        [
            {**alloc._asdict(), "shorter": rank_offsets[alloc.length]}
            for alloc in allocations
        ],
        pa.schema((name, pa.int64()) for name in (*SlotAllocation._fields, "shorter")),
    )
    row_number_col = unique_column_name(pieces_df, "number")
    slots_col = unique_column_name(pieces_df, "slots")
    plan_df = pieces_df.sparkSession.createDataFrame(plan_table).select(
        F.struct("*").alias(slots_col)
    )

    alloc = F.col(slots_col)
    rank = F.col(row_number_col) - alloc["shorter"]
    join_condition = (
        (valid_length == alloc["length"])
        & (rank >= alloc["first_rank"])
        & (rank < alloc["end_rank"])
    )
    slot_index = rank - alloc["first_rank"]
    sequence_id = alloc["first_sequence"] + F.call_function(
        "div", slot_index, alloc["per_sequence"]
    )
    offset = alloc["offset"] + slot_index % alloc["per_sequence"] * alloc["length"]
    return (
        with_global_row_number(
            pieces_df,
            [valid_length.asc_nulls_last(), "doc_id", "piece"],
            row_number_col,
        )
        .join(F.broadcast(plan_df), join_condition, "left")
        .withColumns({"sequence_id": sequence_id, "offset": offset})
        .drop(row_number_col, slots_col)
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated `ids` and its `pieces`.

    `pieces` holds the offset, length, doc_id and piece number of each piece.
    """
    sorted_parts = F.array_sort(
        F.collect_list(F.struct("offset", "length", "doc_id", "piece", "ids"))
    )
    concatenated_ids = F.aggregate(
        "parts", F.lit(b""), lambda acc, part: F.concat(acc, part["ids"])
    )
    return (
        packed_df.filter(F.col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(sorted_parts.alias("parts"))
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            F.transform("parts", lambda part: part.dropFields("ids")).alias("pieces"),
        )
    )
