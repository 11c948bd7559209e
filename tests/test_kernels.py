"""Tests comparing the NumPy kernels with reference implementations."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from magnetide.functions.curves import ANCHOR_MINUTES, build_curve_matrix
from magnetide.functions.hampel import hampel_test
from magnetide.operators.quiet_curves import CurveModels
from tests import brute_force as slow

no_deadline = settings(deadline=None, database=None, derandomize=True)


@no_deadline
@given(
    st.lists(st.integers(-4, 4) | st.integers(-500, 500), max_size=80),
    st.integers(1, 9),
)
def test_hampel_matches_brute_force(hundredths, half_width):
    values = np.array(hundredths) / 100
    expected = slow.hampel(values, half_width, 3).drop(columns="spike")
    for actual, column in zip(hampel_test(values, half_width, 3), expected):
        np.testing.assert_array_equal(actual, expected[column])


def test_spline_interpolates_anchors_and_wraps_around_midnight():
    signal = np.cos(2 * np.pi * np.arange(1440) / 1440)
    curve = signal[ANCHOR_MINUTES] @ build_curve_matrix()
    np.testing.assert_allclose(
        curve[ANCHOR_MINUTES], signal[ANCHOR_MINUTES], atol=1e-14
    )
    np.testing.assert_allclose(curve, signal, atol=2e-5)


def test_tie_break_prefers_power_polynomial_when_spline_is_disabled():
    anchors = np.random.default_rng(1).normal(size=(3, 24))
    best_fits = CurveModels(spline=False).best(anchors)
    for row, model, curve in zip(anchors, best_fits["model"], best_fits["shape"]):
        expected = slow.rank_candidate_models(row).iloc[1]
        assert model == expected["model"] == "poly_8"
        np.testing.assert_allclose(curve, expected["curve"], atol=1e-10)
