"""Column expressions for small arrays, such as one day of minute values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sorted_median(values: Column, minus: Column | float = 0.0) -> Column:
    """Return the exact median of `values - minus`, or null for an empty array.

    `values` must be sorted and contain no nulls.
    """
    size = F.size(values)
    low = F.get(values, F.shiftright(size - 1, 1))
    high = F.get(values, F.shiftright(size, 1))
    return ((low - minus) + (high - minus)) / 2


def interpolate_profile(points: Column, length: int) -> Column:
    """Interpolate slots 0..length-1 from a sorted array of known `(slot, value)` points.

    Interior gaps are interpolated linearly and both ends are padded with the nearest value, with
    no wraparound at midnight. If `points` is empty, all values are null.
    """
    first = F.get(points, 0)
    last = F.try_element_at(points, F.lit(-1))

    def interpolate_segment(point: Column, index: Column) -> Column:
        next_point = F.get(points, index + 1)
        slot_delta = next_point["slot"] - point["slot"]
        value_delta = next_point["value"] - point["value"]
        return F.transform(
            F.sequence(F.lit(0), slot_delta - 1),
            lambda step: point["value"] + value_delta * step / slot_delta,
        )

    filled = F.concat(
        F.array_repeat(first["value"], first["slot"]),
        F.flatten(
            F.transform(F.slice(points, 1, F.size(points) - 1), interpolate_segment)
        ),
        F.array_repeat(last["value"], length - last["slot"]),
    )
    return (
        F.when(F.size(points) == length, points["value"])
        .when(F.size(points) > 0, filled)
        .otherwise(F.array_repeat(F.lit(None).cast("double"), length))
    )
