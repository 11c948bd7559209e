"""Time ranges determined at runtime, expressed as filters that are pushed down to the scan."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from magnetide.functions.clock import EPOCH, MICROSECOND

# Parquet tests every range against every row group, so above this the closest ranges are merged.
MAX_RANGES = 32


@dataclass(frozen=True)
class TimeRanges:
    """Inclusive `(first, last)` ranges of `width`-long slots; may cover more than was requested."""

    ranges: tuple[tuple[int, int], ...]
    width: timedelta

    @classmethod
    def of_slots(cls, slots: Iterable[int], width: timedelta) -> TimeRanges:
        slots = sorted(slots)
        gaps = [
            (left, right) for left, right in zip(slots, slots[1:]) if right - left > 1
        ]
        gaps = sorted(sorted(gaps, key=lambda gap: gap[0] - gap[1])[: MAX_RANGES - 1])
        bounds = [*slots[:1], *(bound for gap in gaps for bound in gap), *slots[-1:]]
        return cls(tuple(zip(bounds[::2], bounds[1::2])), width)

    @classmethod
    def of(cls, cells: DataFrame, width: timedelta) -> TimeRanges:
        """Build the ranges that cover every `slot` in `cells`, across all stations."""
        return cls.of_slots(
            (slot for (slot,) in cells.select("slot").distinct().collect()), width
        )

    def holds(self, slot: int) -> bool:
        return any(first <= slot <= last for first, last in self.ranges)

    def select(self, rows: DataFrame, time_col: str = "ts") -> DataFrame:
        """Filter rows to these ranges.

        When filtering on `ts`, any `day` column is filtered too, for partition pruning.
        """
        rows = (
            self.on_days(rows) if time_col == "ts" and "day" in rows.columns else rows
        )
        return rows.filter(
            _any_of(F.col(time_col).between(*bounds) for bounds in self._times())
        )

    def on_days(self, rows: DataFrame) -> DataFrame:
        date_ranges = ((first.date(), last.date()) for first, last in self._times())
        return rows.filter(
            _any_of(F.col("day").between(*bounds) for bounds in date_ranges)
        )

    def _times(self) -> list[tuple[datetime, datetime]]:
        return [
            (
                EPOCH + first * self.width,
                EPOCH + last * self.width + (self.width - MICROSECOND),
            )
            for first, last in self.ranges
        ]


def _any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, F.lit(False))
