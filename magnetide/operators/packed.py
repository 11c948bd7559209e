"""Packed time series: each row holds the compressed timestamps and values of a time range.

Each task packs its rows in bounded batches as it reads them, so Spark never sorts or shuffles the
raw rows, and a sample takes about two bytes in a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

ROWS_PER_BATCH = 250_000
GROUPS_PER_BATCH = 128


@dataclass(frozen=True)
class PointAggregates:
    """Timestamps and their partial aggregates.

    `totals` has one column per timestamp. Its rows are the row count, then the non-null count of
    each value column, then the sum of each value column.
    """

    micros: np.ndarray
    totals: np.ndarray

    @classmethod
    def of_chunks(cls, chunks: Iterable[bytes]) -> PointAggregates:
        micros, totals = [], []
        for chunk in chunks:
            num_fields, num_points = np.frombuffer(chunk, "<i4", 2).tolist()
            data = pa.decompress(chunk[8:], 8 * num_fields * num_points, "zstd")
            micros.append(np.frombuffer(data, "<i8", num_points).cumsum())
            totals.append(
                np.frombuffer(data, "<f8").reshape(num_fields, num_points)[1:]
            )
        return cls(np.concatenate(micros), np.concatenate(totals, axis=1))

    def chunk(self, start: int, stop: int) -> bytes:
        """Serialize the points in `[start, stop)` to compressed bytes.

        Timestamps are delta-encoded, which compresses well at a constant sampling rate.
        """
        deltas = self.micros[start:stop].astype("<i8")
        deltas[1:] -= self.micros[start : stop - 1]
        data = (
            deltas.tobytes()
            + self.totals[:, start:stop].astype("<f8", copy=False).tobytes()
        )
        shape = np.array([1 + len(self.totals), stop - start], "<i4")
        return shape.tobytes() + pa.compress(data, "zstd", asbytes=True)

    def summed_from(self, run_starts: np.ndarray) -> PointAggregates:
        """Sum each run of consecutive points into one point, given the runs' start indices."""
        if len(run_starts) == len(self.micros):
            return PointAggregates(self.micros, self.totals + 0.0)
        run_ids = np.repeat(
            np.arange(len(run_starts)), np.diff(run_starts, append=len(self.micros))
        )
        return PointAggregates(
            self.micros[run_starts],
            np.array([np.bincount(run_ids, row) for row in self.totals]),
        )

    def by_time(self) -> PointAggregates:
        """Sort the points by timestamp and merge those with equal timestamps."""
        if (self.micros[1:] > self.micros[:-1]).all():
            return self
        sort_indices = np.argsort(self.micros, kind="stable")
        sorted_points = PointAggregates(
            self.micros[sort_indices], self.totals.take(sort_indices, axis=1)
        )
        return sorted_points.summed_from(
            np.flatnonzero(_flag_run_starts(sorted_points.micros))
        )

    def counts(self) -> np.ndarray:
        return self.totals[1 : 1 + len(self.totals) // 2]

    def means(self) -> np.ndarray:
        """Return one row of means per value column, with 0 wherever the count is 0."""
        return self.totals[1 + len(self.totals) // 2 :] / np.maximum(self.counts(), 1)


def _flag_run_starts(values: np.ndarray) -> np.ndarray:
    return np.append(True, values[1:] != values[:-1])


def coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate batches to about `ROWS_PER_BATCH` rows each.

    This gives each station many rows per batch, even when stations are interleaved.
    """
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        if (num_rows := num_rows + len(batch)) >= ROWS_PER_BATCH:
            combined = pa.concat_batches(buffer)
            buffer = []
            num_rows = 0
            yield combined
    if num_rows:
        yield pa.concat_batches(buffer)


def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches to at most `GROUPS_PER_BATCH` rows, for rows that expand into large arrays."""
    for batch in batches:
        for start in range(0, len(batch), GROUPS_PER_BATCH):
            yield batch.take(
                np.arange(start, min(start + GROUPS_PER_BATCH, len(batch)))
            )


def find_series_boundaries(
    batch: pa.RecordBatch, keys: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort indices by `keys` and `micros`, and a mask of series starts in that order."""
    columns = pa.table(batch.select(keys)).flatten().columns
    encoded = (
        column.chunk(0).dictionary_encode(null_encoding="encode") for column in columns
    )
    codes = [column.indices.to_numpy() for column in encoded]
    sort_indices = np.lexsort([batch["micros"].to_numpy(), *codes])
    return sort_indices, np.any(
        [_flag_run_starts(code[sort_indices]) for code in codes], axis=0
    )


def pack(
    rows: DataFrame, keys: Sequence[str], *value_cols: str, summed: bool = False
) -> DataFrame:
    """Pack each group's `ts` and `value_cols` into one or more rows with a binary `chunk`.

    `ts` must be non-null. With `summed`, all rows in a chunk that share a timestamp are
    pre-aggregated into one point.
    """
    keys = list(keys)

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in coalesce_batches(batches):
            sort_indices, is_group_start = find_series_boundaries(batch, keys)
            totals = np.ones((1 + 2 * len(value_cols), len(batch)))
            for i, name in enumerate(value_cols, 1):
                totals[i] = (
                    batch[name].is_valid().to_numpy(zero_copy_only=False)[sort_indices]
                )
                totals[i + len(value_cols)] = (
                    batch[name].fill_null(0.0).to_numpy()[sort_indices]
                )
            points = PointAggregates(batch["micros"].to_numpy()[sort_indices], totals)
            group_keys = batch.select(keys).take(sort_indices[is_group_start])
            if summed:
                run_starts = np.flatnonzero(
                    is_group_start | _flag_run_starts(points.micros)
                )
                points, is_group_start = (
                    points.summed_from(run_starts),
                    is_group_start[run_starts],
                )
            offsets = [*np.flatnonzero(is_group_start).tolist(), len(is_group_start)]
            chunks = [points.chunk(*bounds) for bounds in pairwise(offsets)]
            yield group_keys.append_column("chunk", pa.array(chunks, pa.binary()))

    double_cols = (F.col(name).cast("double") for name in value_cols)
    projected = rows.select(*keys, F.unix_micros("ts").alias("micros"), *double_cols)
    schema = StructType(
        [*rows.select(*keys).schema, *StructType.fromDDL("chunk binary")]
    )
    return projected.mapInArrow(pack_batches, schema)


def _collect_chunks(packed: DataFrame) -> DataFrame:
    keys = packed.drop("chunk").columns
    return packed.groupBy(*keys).agg(F.collect_list("chunk").alias("chunks"))


def _explode_points(
    groups: DataFrame,
    value_cols: Sequence[str],
    decode: Callable[[list[bytes]], PointAggregates],
) -> DataFrame:
    """Decode each group's `chunks` with `decode` and return one row per point."""
    key_schema = groups.drop("chunks").schema
    key_names = key_schema.names

    def build_batch(
        group_keys: pa.RecordBatch, decoded: list[PointAggregates]
    ) -> pa.RecordBatch:
        micros = [group.micros for group in decoded]
        totals = [group.totals for group in decoded]
        points = PointAggregates(np.concatenate(micros), np.concatenate(totals, axis=1))
        rows = group_keys.take(
            np.repeat(np.arange(len(decoded)), list(map(len, micros)))
        )
        rows = rows.append_column("ts", pa.array(points.micros))
        rows = rows.append_column("n", pa.array(points.totals[0].astype(np.int64)))
        for name, mean, count in zip(value_cols, points.means(), points.counts()):
            rows = rows.append_column(name, pa.array(mean, mask=count == 0))
        return rows

    def expand_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            buffer, num_points = [], 0
            for num_decoded, chunks in enumerate(batch["chunks"].to_pylist(), 1):
                buffer.append(decode(chunks))
                if (
                    num_points := num_points + len(buffer[-1].micros)
                ) >= ROWS_PER_BATCH or num_decoded == len(batch):
                    yield build_batch(
                        batch.select(key_names).slice(num_decoded - len(buffer)), buffer
                    )
                    buffer, num_points = [], 0

    point_ddl = ", ".join(
        ["ts bigint", "n bigint", *(f"`{name}` double" for name in value_cols)]
    )
    rows = groups.mapInArrow(
        expand_batches, StructType([*key_schema, *StructType.fromDDL(point_ddl)])
    )
    return rows.withColumn("ts", F.timestamp_micros("ts"))


def unpack(packed: DataFrame, *value_cols: str) -> DataFrame:
    """Unpack each chunk into rows within its current partition, without a shuffle."""
    single_chunk_groups = packed.withColumn("chunks", F.array("chunk")).drop("chunk")
    return _explode_points(
        single_chunk_groups, value_cols, PointAggregates.of_chunks
    ).drop("n")


def unpack_means(packed: DataFrame, *value_cols: str) -> DataFrame:
    """Unpack `summed` chunks into the row count `n` and value means per group and distinct `ts`."""
    return _explode_points(
        _collect_chunks(packed),
        value_cols,
        lambda chunks: PointAggregates.of_chunks(chunks).by_time(),
    )


def aggregate_packed(
    packed: DataFrame, summarise: Callable[[np.ndarray, np.ndarray], dict], schema: str
) -> DataFrame:
    """Apply `summarise` to each group's sorted timestamps and their means; NaN becomes null."""
    key_schema = packed.drop("chunk").schema
    summary_schema = StructType.fromDDL(schema)
    key_names = key_schema.names
    arrow_schema = to_arrow_schema(summary_schema)

    def summarise_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            series = (
                PointAggregates.of_chunks(chunks).by_time()
                for chunks in batch["chunks"].to_pylist()
            )
            rows = [summarise(points.micros, *points.means()) for points in series]
            result = batch.select(key_names)
            for field in arrow_schema:
                column = pa.array(
                    [row[field.name] for row in rows], field.type, from_pandas=True
                )
                result = result.append_column(field, column)
            yield result

    return _collect_chunks(packed).mapInArrow(
        summarise_batches, StructType([*key_schema, *summary_schema])
    )
