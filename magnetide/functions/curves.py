"""Fit smooth daily curves to 24 hourly anchor points.

The anchor minutes are fixed, so each fit is a constant linear map. Any number of station days can
be fitted with a single matrix multiplication, without solving a system per day.
"""

from __future__ import annotations

import numpy as np
from numpy.polynomial import chebyshev, polynomial

from magnetide.functions.clock import HOURS_PER_DAY, MINUTES_PER_DAY

SPLINE = "spline"
ANCHOR_MINUTES = 60 * np.arange(HOURS_PER_DAY) + 30
_DAY_MINUTES = np.arange(MINUTES_PER_DAY)


def _polynomial_basis(family: str, degree: int, minutes: np.ndarray) -> np.ndarray:
    vandermonde = {"poly": polynomial.polyvander, "cheb": chebyshev.chebvander}[family]
    return vandermonde(2 * minutes / (MINUTES_PER_DAY - 1) - 1, degree)


def build_coefficient_matrix(family: str, degree: int) -> np.ndarray:
    """Build the 24 x (degree + 1) matrix mapping anchors to least-squares coefficients.

    The coefficients are defined over the domain [-1, 1].
    """
    return np.linalg.pinv(_polynomial_basis(family, degree, ANCHOR_MINUTES)).T


def _periodic_b_spline_basis(minutes: np.ndarray) -> np.ndarray:
    """Evaluate the 24 cubic B-splines centred on the anchors, with a period of one day."""
    distance_minutes = np.abs(minutes[:, None] - ANCHOR_MINUTES)
    distance_hours = (
        np.minimum(distance_minutes, MINUTES_PER_DAY - distance_minutes) / 60
    )
    return (
        np.clip(2 - distance_hours, 0, None) ** 3
        - 4 * np.clip(1 - distance_hours, 0, None) ** 3
    ) / 6


def build_curve_matrix(degree: int | None = None) -> np.ndarray:
    """Build the 24 x 1440 matrix mapping anchors to per-minute curve values.

    The curve is a polynomial of the given `degree`, or a periodic spline if `degree` is None.
    """
    if degree is None:
        anchor_basis = _periodic_b_spline_basis(ANCHOR_MINUTES)
        return np.linalg.solve(anchor_basis, _periodic_b_spline_basis(_DAY_MINUTES).T)
    return (
        build_coefficient_matrix("cheb", degree)
        @ _polynomial_basis("cheb", degree, _DAY_MINUTES).T
    )


def compute_fit_metrics(
    anchors: np.ndarray, degree: int | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the RMSE at the anchors and the roughness (mean squared second difference) per row."""
    curve_matrix = build_curve_matrix(degree)
    roughness = np.mean((anchors @ np.diff(curve_matrix, n=2)) ** 2, axis=1)
    if degree is None:
        return np.zeros(len(anchors)), roughness
    errors = anchors @ curve_matrix[:, ANCHOR_MINUTES] - anchors
    return np.sqrt(np.mean(errors**2, axis=1)), roughness


def harmonic_basis(minutes: np.ndarray, harmonics: int) -> np.ndarray:
    """Build a Fourier design matrix: an intercept, then a cosine and sine per daily harmonic."""
    angles = (
        2 * np.pi * np.outer(minutes, np.arange(1, harmonics + 1)) / MINUTES_PER_DAY
    )
    fourier_terms = np.stack([np.cos(angles), np.sin(angles)], axis=2).reshape(
        len(minutes), -1
    )
    return np.column_stack([np.ones(len(minutes)), fourier_terms])
