"""Null-aware arithmetic."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(value: Column, places: int = 2) -> Column:
    """Round the scaled binary value like NumPy; ``bround`` rounds the decimal representation."""
    return F.rint(value * 10**places) / 10**places


def sqrt_or_null(value: Column) -> Column:
    """Return the square root, or null instead of NaN for negative values."""
    return F.when(value >= 0, F.sqrt(value))


def clamp(value: Column, low: Column, high: Column) -> Column:
    """Clamp ``value`` to ``[low, high]``. Null values stay null and null bounds are ignored."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def floor_at_zero(value: Column) -> Column:
    """Replace negative values with zero, preserving nulls."""
    return F.when(value < 0, 0.0).otherwise(value)


def sum_or_zero(value: Column | str) -> Column:
    """Aggregate function: return the sum of non-null values, or 0 if there are none."""
    return F.coalesce(F.sum(value), F.lit(0))


def root_mean_square(value: Column) -> Column:
    """Aggregate function: return the root mean square (RMS)."""
    return F.sqrt(F.avg(value * value))


def array_mean(values: Column | str) -> Column:
    """Return the mean of a non-empty array, or null if any element is null."""
    return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value) / F.size(
        values
    )


def interpolate(x: Column, xs: Sequence[Column | float], ys: Sequence[float]) -> Column:
    """Interpolate piecewise linearly over increasing ``xs``, clamping to the endpoint values."""
    expr = F.when(x <= xs[0], ys[0])
    for (x0, x1), (y0, y1) in zip(pairwise(xs), pairwise(ys), strict=True):
        expr = expr.when(x < x1, y0 + (x - x0) / (x1 - x0) * (y1 - y0))
    return expr.when(x.isNotNull(), ys[-1])
