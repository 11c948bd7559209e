"""Geomagnetic field formulas. Intensities are in nT and angles in degrees."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from magnetide.functions.clock import minute_of_day

# Lower range limits of K = 1..9 in nT on the standard scale, whose K9 limit is 500 nT.
STANDARD_K_LIMITS = (5, 10, 20, 40, 70, 120, 200, 330, 500)


def scale_k_limits(k9: float = 350.0) -> list[float]:
    """Scale the nine standard K limits to a station's K9 limit, for use in the station registry."""
    return [limit * k9 / STANDARD_K_LIMITS[-1] for limit in STANDARD_K_LIMITS]


def classify_k_index(
    field_range: Column, limits: Column, decimals: int | None = None
) -> Column:
    """Return the K index (0..9): the number of `limits` less than or equal to `field_range`.

    If `decimals` is set, both sides are rounded before comparison to absorb floating-point error.
    """

    def maybe_round(value: Column) -> Column:
        return value if decimals is None else F.round(value, decimals)

    limits_reached = F.filter(
        limits, lambda limit: maybe_round(limit) <= maybe_round(field_range)
    )
    return F.when(field_range.isNotNull(), F.size(limits_reached))


def north_component(h: Column, declination: Column) -> Column:
    return h * F.cos(F.radians(declination))


def east_component(h: Column, declination: Column) -> Column:
    return h * F.sin(F.radians(declination))


def inclination(h: Column, vertical: Column) -> Column:
    """Return the inclination (dip angle) of the field, defined as 0 where H is zero."""
    return F.when((h == 0) & vertical.isNotNull(), 0.0).otherwise(
        F.degrees(F.atan2(vertical, h))
    )


def total_field(h: Column, vertical: Column) -> Column:
    return F.sqrt(h * h + vertical * vertical)


def evaluate_linear_model(ts: Column | str = "ts") -> Column:
    """Evaluate the linear quiet-H model in columns `a0` and `a1` at `ts`, ignoring seconds."""
    return F.col("a0") + F.col("a1") * minute_of_day(ts)


def correct_for_latitude(disturbance: Column, geomagnetic_latitude: Column) -> Column:
    """Normalise a station's disturbance to its equivalent at the geomagnetic equator."""
    return disturbance / F.cos(F.radians(geomagnetic_latitude))
