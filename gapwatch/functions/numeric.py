"""Floating-point helpers. Spark orders NaN above every number, so comparisons need guards."""

import math
from collections.abc import Iterable
from functools import reduce
from operator import add, and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    floor,
    greatest,
    isnan,
    least,
    lit,
    size,
    when,
)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical AND."""
    return reduce(and_, conditions)


def sum_of(terms: Iterable[Column]) -> Column:
    """Return the row-wise sum of the given columns."""
    return reduce(add, terms)


def is_finite(value: Column | str) -> Column:
    """Return whether a value is neither NaN nor infinite; null for null input."""
    return F.abs(value) < math.inf


def exceeds(value: Column, threshold: Column | float) -> Column:
    """Return whether a value is strictly above a threshold; false for NaN and null."""
    return coalesce((value > threshold) & ~isnan(value), lit(False))


def clamp(value: Column | str, low: float, high: float) -> Column:
    """Clamp a value to ``[low, high]``; null becomes ``low``."""
    return least(greatest(value, lit(low)), lit(high))


def median_of_three(a: Column, b: Column, c: Column) -> Column:
    """Return the median of three values."""
    return greatest(least(a, b), least(greatest(a, b), c))


def fraction_where(condition: Column) -> Column:
    """Return an aggregate expression for the fraction of rows that meet a condition."""
    return avg(condition.cast("double"))


def weighted_mean(value_col: str, weight_col: str) -> Column:
    """Return an aggregate expression that combines partial means into a weighted mean."""
    return F.sum(col(value_col) * col(weight_col)) / F.sum(weight_col)


def interpolate(low: Column, high: Column, fraction: Column) -> Column:
    """Linearly interpolate between ``low`` and ``high``, starting from the nearer endpoint.

    This matches NumPy's rounding for percentiles. Spark's ``percentile`` can differ in the last
    bit, which is enough to reclassify a reading that lies exactly on an outlier fence.
    """
    span = high - low
    return when(fraction < 0.5, low + span * fraction).otherwise(
        high - span * (1 - fraction)
    )


def quantile_of_sorted(values: Column, p: float) -> Column:
    """Return the interpolated quantile of a sorted, non-empty array."""
    position = (size(values) - 1) * p
    lower_index = floor(position).cast("int")
    upper_index = ceil(position).cast("int")
    return interpolate(values[lower_index], values[upper_index], position - lower_index)
