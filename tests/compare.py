"""Comparison of tables, whatever their row order and whichever engine made them."""

from __future__ import annotations

from functools import cache

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from magnetide.sources.schemas import TABLE_SCHEMAS


def to_pandas(rows: DataFrame | pa.Table | pd.DataFrame) -> pd.DataFrame:
    """A frame with naive UTC times, and dates as times at midnight."""
    if isinstance(rows, pd.DataFrame):
        return rows
    table = rows.toArrow() if isinstance(rows, DataFrame) else rows
    columns = [
        column.cast(pa.timestamp("us")) if pa.types.is_temporal(column.type) else column
        for column in table.columns
    ]
    return pa.table(columns, table.column_names).to_pandas(
        coerce_temporal_nanoseconds=True
    )


@cache
def _connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    connection.execute("SET GLOBAL TimeZone = 'UTC'")
    for table in TABLE_SCHEMAS:
        connection.execute(f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'")
    return connection


def run_sql(sql: str, folder: str) -> pd.DataFrame:
    return to_pandas(pa.table(_connect_duckdb(folder).cursor().sql(sql)))


def _is_list_column(column: pd.Series) -> bool:
    return any(
        isinstance(value, (list, np.ndarray)) for value in column.dropna().head(1)
    )


def _sort_rows(frame: pd.DataFrame) -> pd.DataFrame:
    """Sorted by the exact columns first, so that noise in the others cannot reorder rows."""
    scalars = frame[[name for name in frame if not _is_list_column(frame[name])]]
    numbers = scalars.select_dtypes("number")
    fractional = [name for name in numbers if (numbers[name].dropna() % 1 != 0).any()]
    order = [name for name in scalars if name not in fractional] + fractional
    return frame.loc[scalars.round(7).sort_values(order).index].reset_index(drop=True)


def _lists_equal(one, other, tolerance: float) -> bool:
    if one is None or other is None or len(one) != len(other):
        return one is other
    if len(one) and isinstance(one[0], float):
        return np.allclose(one, other, rtol=0, atol=tolerance)
    return list(one) == list(other)


def assert_frames_equal(actual, expected, tolerance: float = 1e-7) -> None:
    """The same columns and rows, with numbers equal to within an absolute `tolerance`."""
    actual, expected = (
        to_pandas(rows).reset_index(drop=True) for rows in (actual, expected)
    )
    assert list(actual.columns) == list(expected.columns)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    actual, expected = _sort_rows(actual), _sort_rows(expected.infer_objects())
    for name in actual:
        got, wanted = actual[name], expected[name]
        if _is_list_column(got) or _is_list_column(wanted):
            equal = np.array(
                [_lists_equal(*pair, tolerance) for pair in zip(got, wanted)]
            )
        elif got.dtype.kind in "fi":
            equal = np.isclose(
                got, wanted.astype(float), rtol=0, atol=tolerance, equal_nan=True
            )
        else:
            equal = (got.isna() & wanted.isna()) | (
                got.astype(object) == wanted.astype(object)
            )
        assert equal.all(), (
            f"{name} differs in {(~equal).sum()} rows; got\n{actual[~equal].head(3).to_string()}\n"
            f"instead of\n{expected[~equal].head(3).to_string()}"
        )
