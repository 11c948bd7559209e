"""Exact top-k inner product search using vector approximation files (VA-files).

The index is a table of blocks. Each block quantizes every dimension into equal-frequency cells and
stores each vector's cell indices alongside the vector. A search scans the cells to bound the
distance, defined as the negated inner product. It then reads exact vectors in order of their lower
bound until no remaining candidate can enter the top k.

Each pair of query block and index block is processed in its own task, so neither side is broadcast
or collected, and a task emits only k rows per query. Each block is serialized as a single row,
using the narrowest integer types that fit its values.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from io import BytesIO
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from magnetide.scratch import materialize

# Below this squared norm, every inner product fits in a 64-bit integer.
MAX_SQUARED_NORM = 9.2e18
READS_PER_STEP = 16
INTEGER_TYPES = (np.int8, np.uint8, np.int16, np.int32, np.int64)
RESULT_COLUMNS = ("query_id", "query_key", "vec_id", "score")


def quantize_vector(vector: Column, scale: int) -> Column:
    """Return floor(scale * x) for each component, or null if the vector cannot be scored.

    A vector cannot be scored if it is null, has a null or non-finite component, or has a norm large
    enough to overflow its scores.
    """
    scaled = F.transform(vector, lambda x: x.cast("double") * scale)
    squared_norm = F.aggregate(scaled, F.lit(0.0), lambda acc, x: acc + x * x)
    return F.when(
        squared_norm < MAX_SQUARED_NORM, F.transform(scaled, lambda x: F.floor(x))
    )


def _to_padded_matrix(vectors: pa.Array) -> np.ndarray:
    """Stack the vectors as matrix rows, zero-padded to the longest vector."""
    lengths = pc.list_value_length(vectors).to_numpy()
    n_dims = max(int(lengths.max()), 1)
    matrix = np.zeros((len(lengths), n_dims), np.int64)
    matrix[np.arange(n_dims) < lengths[:, None]] = pc.list_flatten(vectors).to_numpy()
    return matrix


def _serialize_array(values: np.ndarray) -> bytes:
    min_value = values.min()
    max_value = values.max()
    buffer = BytesIO()
    valid_types = (
        info
        for info in map(np.iinfo, INTEGER_TYPES)
        if info.min <= min_value and max_value <= info.max
    )
    np.save(buffer, values.astype(next(valid_types).dtype))
    return buffer.getvalue()


def _deserialize_arrays(block: pa.Table) -> Iterator[np.ndarray]:
    return (
        np.load(BytesIO(payload)).astype(np.int64)
        for payload in block["arrays"][0].as_py()
    )


@dataclass(frozen=True)
class ApproximationFile:
    """Vectors sorted by id, with their cell index per dimension and each cell's min and max."""

    ids: np.ndarray
    vectors: np.ndarray
    cells: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray, bits: int) -> Self:
        order = np.argsort(ids)
        ids, vectors = ids[order], vectors[order]
        sorted_values = np.sort(vectors, axis=0)
        lows = sorted_values[np.arange(1 << bits) * len(ids) >> bits]
        cells = np.empty(vectors.shape, np.uint8)
        highs = lows.copy()
        for dim, values in enumerate(vectors.T):
            cells[:, dim] = np.searchsorted(lows[:, dim], values, side="right") - 1
            np.maximum.at(highs[:, dim], cells[:, dim], values)
        return cls(ids, vectors, cells, lows, highs)

    def bounds(self, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, for each query, cell-based lower and upper bounds on each vector's distance."""
        dims = np.arange(self.cells.shape[1])
        midpoints = ((self.lows + self.highs) / 2)[self.cells, dims]
        # The second term allows for floating-point error in sums too large to represent exactly.
        radii = ((self.highs - self.lows) / 2)[self.cells, dims] + 1e-12 * np.abs(
            midpoints
        )
        for start in range(0, len(queries), 64):
            query_batch = queries[start : start + 64].astype(float)
            estimate = -query_batch @ midpoints.T
            max_error = np.abs(query_batch) @ radii.T * (1 + 1e-12)
            yield from zip(np.ceil(estimate - max_error), estimate + max_error)

    def nearest(
        self,
        query: np.ndarray,
        query_id: int,
        lower: np.ndarray,
        upper: np.ndarray,
        k: int,
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the k nearest row indices, their distances and the count of exact vectors read."""
        candidates = np.flatnonzero(self.ids != query_id)
        if len(candidates) > k:
            candidates = candidates[
                lower[candidates] <= np.partition(upper[candidates], k - 1)[k - 1]
            ]
        candidates = candidates[np.argsort(lower[candidates], kind="stable")]
        rows = candidates[:0]
        distances = candidates[:0]
        n_read = 0
        while n_read < len(candidates):
            next_candidate = int(lower[candidates[n_read]]), candidates[n_read]
            if len(rows) == k and next_candidate > (int(distances[-1]), rows[-1]):
                break
            batch = candidates[n_read : n_read + max(READS_PER_STEP, n_read // 2)]
            rows = np.append(rows, batch)
            distances = np.append(distances, -(self.vectors[batch] @ query))
            top_k = np.lexsort((rows, distances))[:k]
            rows = rows[top_k]
            distances = distances[top_k]
            n_read = n_read + len(batch)
        return rows, distances, n_read


def _materialize_blocks(
    vectors_df: DataFrame,
    rows_per_block: int,
    build_arrays: Callable[..., Iterable[np.ndarray]],
) -> tuple[DataFrame, int]:
    """Hash the distinct valid vectors into blocks; return the materialized table and block count.

    Each `block` stores the `arrays` that `build_arrays` returns for its ids and vector matrix.
    """

    def serialize_block(key: tuple, rows: pa.Table) -> pa.Table:
        arrays = build_arrays(
            rows["vec_id"].to_numpy(), _to_padded_matrix(rows["vector"])
        )
        return pa.table(
            {"block": [key[0]], "arrays": [list(map(_serialize_array, arrays))]}
        )

    valid_df = vectors_df.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    ).filter(F.col("vec_id").isNotNull() & F.forall("vector", F.isnotnull))
    # Count all rows, including invalid ones, to avoid reading the vector column.
    n_blocks = max(-(-vectors_df.count() // rows_per_block), 1)
    block_id = F.pmod(F.xxhash64("vec_id", "vector"), F.lit(n_blocks)).cast("int")
    grouped = valid_df.distinct().withColumn("block", block_id).groupBy("block")
    return (
        materialize(
            grouped.applyInArrow(serialize_block, "block int, arrays array<binary>"),
            "blocks",
        ),
        n_blocks,
    )


@dataclass(frozen=True)
class VectorIndex:
    """A VA-file index over a table of vectors, with one row for each of `n_blocks` blocks."""

    blocks: DataFrame
    n_blocks: int

    @classmethod
    def build(
        cls, vectors_df: DataFrame, bits: int = 6, rows_per_block: int = 16_384
    ) -> Self:
        """Index every row's `vec_id` and integer `vector`, with 2^`bits` cells per dimension.

        Rows with a null id, vector or component are dropped, and the rest are deduplicated.
        """
        if not 1 <= bits <= 8 or rows_per_block < 1:
            raise ValueError("bits must be from 1 to 8, and a block must hold a row")

        def build_va_file_arrays(
            ids: np.ndarray, matrix: np.ndarray
        ) -> Iterable[np.ndarray]:
            return vars(ApproximationFile.build(ids, matrix, bits)).values()

        return cls(
            *_materialize_blocks(vectors_df, rows_per_block, build_va_file_arrays)
        )

    def search(
        self, queries_df: DataFrame, k: int, queries_per_block: int = 8_192
    ) -> DataFrame:
        """Return each query's top k inner products as query_id, rank (1-based), vec_id and score.

        Queries use the same schema, null handling and deduplication as indexed rows. A query never
        matches its own id, and ties go to the smaller id. If there are fewer than k candidates, all
        are returned, so the result is empty if either side is. Shorter vectors are zero-padded.
        Different vectors with the same id are treated as separate queries and separate candidates.
        """
        if k < 1 or queries_per_block < 1:
            raise ValueError("k and queries_per_block must be at least 1")

        def search_tile(
            tile_key: tuple, index_block: pa.Table, query_block: pa.Table
        ) -> pa.Table:
            results = [np.empty((len(RESULT_COLUMNS), 0), np.int64)]
            if index_block.num_rows and query_block.num_rows:
                va_file, (query_ids, matrix) = ApproximationFile(
                    *_deserialize_arrays(index_block)
                ), _deserialize_arrays(query_block)
                n_dims = va_file.vectors.shape[1]
                matrix = np.pad(
                    matrix[:, :n_dims], ((0, 0), (0, max(n_dims - matrix.shape[1], 0)))
                )
                # Key queries by their position in the materialized blocks, since ids may repeat.
                query_keys = (tile_key[1].as_py() << 32) + np.arange(len(query_ids))
                for query_id, query_key, query, bounds in zip(
                    query_ids, query_keys, matrix, va_file.bounds(matrix)
                ):
                    rows, distances, _ = va_file.nearest(query, query_id, *bounds, k)
                    results.append(
                        np.broadcast_arrays(
                            query_id, query_key, va_file.ids[rows], -distances
                        )
                    )
            return pa.table(dict(zip(RESULT_COLUMNS, np.hstack(results))))

        query_blocks_df, n_query_blocks = _materialize_blocks(
            queries_df, queries_per_block, lambda *arrays: arrays
        )
        query_blocks_df = query_blocks_df.withColumnRenamed("block", "query_block")
        n_partitions = min(self.n_blocks * n_query_blocks, 100_000)

        def replicate_to_tiles(
            blocks_df: DataFrame, other_block_col: str, n_other_blocks: int
        ):
            replicated_df = blocks_df.withColumn(
                other_block_col,
                F.explode(F.sequence(F.lit(0), F.lit(n_other_blocks - 1))),
            )
            return replicated_df.repartition(
                n_partitions, "block", "query_block"
            ).groupBy("block", "query_block")

        rank_window = Window.partitionBy("query_id", "query_key").orderBy(
            F.desc("score"), "vec_id"
        )
        return (
            replicate_to_tiles(self.blocks, "query_block", n_query_blocks)
            .cogroup(replicate_to_tiles(query_blocks_df, "block", self.n_blocks))
            .applyInArrow(
                search_tile, ", ".join(f"{name} long" for name in RESULT_COLUMNS)
            )
            .withColumn("rank", F.row_number().over(rank_window))
            .filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score")
        )
