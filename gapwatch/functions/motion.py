"""Vehicle motion expressions over track rows, consistent across both directions of travel."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, signum, when

from gapwatch.functions.numeric import all_of, is_finite
from gapwatch.schemas import MEASUREMENT_COLUMNS

CRITICAL_TTC_S = 3.0
TAILGATING_THW_S = 1.0
HARD_BRAKING_DECELERATION = 2.0


def has_finite_measurements() -> Column:
    """Return whether all measurements in the row are finite."""
    return all_of(is_finite(name) for name in MEASUREMENT_COLUMNS)


def speed() -> Column:
    """Return the absolute longitudinal velocity."""
    return F.abs("x_velocity")


def direction() -> Column:
    """Return -1 for travel in the negative x direction, otherwise 1."""
    return when(col("x_velocity") < 0, -1).otherwise(1)


def centre() -> Column:
    """Return the longitudinal centre of the vehicle's bounding box."""
    return col("x") + col("width") / 2


def forward_acceleration() -> Column:
    """Return acceleration in the direction of travel: negative when braking, 0 when stationary."""
    return col("x_acceleration") * signum("x_velocity")


def closing_speed() -> Column:
    """Return the vehicle's speed minus that of the preceding vehicle."""
    return speed() - F.abs("preceding_x_velocity")


def is_gap_below(gap_col: str, threshold_seconds: float) -> Column:
    """Return whether a time gap is positive and below a threshold.

    Zero means there is no preceding vehicle, and a negative value means the gap is widening.
    """
    return (col(gap_col) > 0) & (col(gap_col) < threshold_seconds)


def is_critical() -> Column:
    """Return whether the time to collision is positive and under three seconds."""
    return is_gap_below("ttc", CRITICAL_TTC_S)


def is_tailgating() -> Column:
    """Return whether the time headway is positive and under one second."""
    return is_gap_below("thw", TAILGATING_THW_S)


def is_braking_hard() -> Column:
    """Return whether the vehicle is decelerating by at least 2 m/s^2."""
    return forward_acceleration() <= -HARD_BRAKING_DECELERATION


def positive_ttc() -> Column:
    """Return the time to collision while the gap is closing, otherwise null."""
    return when(col("ttc") > 0, col("ttc"))


def is_other_vehicle(neighbour_col: str) -> Column:
    """Return whether a neighbour column references a vehicle other than the row's own."""
    return ~col(neighbour_col).isin(0, col("id"))
