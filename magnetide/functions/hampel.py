"""Hampel outlier detection for a block of consecutive samples."""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Scale factor from median absolute deviation (MAD) to standard deviation for Gaussian noise.
MAD_TO_SIGMA = 1.4826
_WINDOW_BATCH_SIZE = 4096


def hampel_test(
    values: np.ndarray, half_width: int, n_sigmas: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the median, threshold and outlier flag for each value, using a centred window.

    The median and threshold are NaN where the window is incomplete. The threshold is also NaN
    where the window's MAD is zero, so a stuck sensor produces no outliers.
    """
    median, mad = np.full((2, len(values)), np.nan)
    valid_end = len(values) - half_width
    for start in range(half_width, valid_end, _WINDOW_BATCH_SIZE):
        stop = min(start + _WINDOW_BATCH_SIZE, valid_end)
        batch = values[start - half_width : stop + half_width]
        sorted_windows = np.sort(
            sliding_window_view(batch, 2 * half_width + 1)
        ).T.copy()
        batch_median = median[start:stop] = sorted_windows[half_width]
        # The half_width + 1 values closest to the median are contiguous in sorted order, so the
        # MAD is the smallest maximum deviation over all slices of that length.
        max_deviations = np.maximum(
            batch_median - sorted_windows[: half_width + 1],
            sorted_windows[half_width:] - batch_median,
        )
        mad[start:stop] = max_deviations.min(axis=0)
    threshold = np.where(mad > 0, n_sigmas * MAD_TO_SIGMA * mad, np.nan)
    return median, threshold, np.abs(values - median) > threshold
