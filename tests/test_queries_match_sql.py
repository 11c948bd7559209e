"""Check each query's output against its reference SQL statement, where one is defined."""

from __future__ import annotations

import inspect

import pytest

from magnetide.queries import discover_queries
from tests.compare import assert_frames_equal, run_sql

# These queries round their output, and the two engines may round halfway values differently.
TOLERANCES = {"preview_series": 1.01e-4, "publish_minute_files": 0.0101}


def queries_with_sql():
    for name, query in discover_queries().items():
        if sql := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None):
            tolerance = TOLERANCES.get(name, 1e-7)
            yield pytest.param(
                sql, tolerance, id=name, marks=pytest.mark.checks(query=query)
            )


@pytest.mark.parametrize(("sql", "tolerance"), list(queries_with_sql()))
def test_query_matches_reference_sql(actual, network, sql, tolerance):
    expected = run_sql(sql, network.folder)
    assert len(expected) > 0
    assert_frames_equal(actual, expected, tolerance)
