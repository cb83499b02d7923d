"""Tukey's outlier fences for time to collision, over the columns ``q1``, ``q3`` and ``ttc``."""

from pyspark.sql import Column
from pyspark.sql.functions import col, isnan, when

QUARTILES = {"q1": 0.25, "q3": 0.75}
IQR_MULTIPLIER = 1.5


def compute_iqr_fences(
    q1: Column, q3: Column, multiplier: Column | float = IQR_MULTIPLIER
) -> tuple[Column, Column]:
    """Return the lower and upper fences, ``multiplier`` times the IQR beyond the quartiles."""
    margin = (q3 - q1) * multiplier
    return q1 - margin, q3 + margin


def fence_columns(multiplier: Column | float = IQR_MULTIPLIER) -> dict[str, Column]:
    """Return the ``lower_fence`` and ``upper_fence`` column expressions."""
    lower, upper = compute_iqr_fences(col("q1"), col("q3"), multiplier)
    return {"lower_fence": lower, "upper_fence": upper}


def outlier_status(multiplier: Column | float = IQR_MULTIPLIER) -> Column:
    """Classify a reading for outlier removal, returning the first status that applies.

    In order: ``voided`` (the vehicle has a NaN fence), ``below_fence``, ``above_fence``,
    ``negative`` or ``kept``. Both fences are inclusive, and zero is not negative.
    """
    lower, upper = fence_columns(multiplier).values()
    ttc = col("ttc")
    return (
        when(isnan(lower) | isnan(upper), "voided")
        .when(ttc < lower, "below_fence")
        .when(ttc > upper, "above_fence")
        .when(ttc < 0, "negative")
        .otherwise("kept")
    )
