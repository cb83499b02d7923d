"""Risk ratio expressions: a vehicle's average speed divided by its minimum time to collision."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nanvl, try_divide

from gapwatch.functions.numeric import exceeds

DEFAULT_TOLERANCE = 1.0


def risk_ratio() -> Column:
    """Return ``abs(average_velocity / min_ttc)``, or null if ``min_ttc`` is 0.

    The result is unbounded and may be NaN.
    """
    return F.abs(try_divide("average_velocity", "min_ttc"))


def risk_ratio_or_null() -> Column:
    """Return the risk ratio, replacing NaN with null."""
    return nanvl(risk_ratio(), lit(None).cast("double"))


def is_scorable() -> Column:
    """Return whether a summary has the fields needed for scoring. ``min_ttc`` 0 means missing."""
    return (
        col("id").isNotNull()
        & col("average_velocity").isNotNull()
        & (col("min_ttc") != 0)
    )


def has_no_ttc() -> Column:
    """Return whether both TTC bounds are 0, meaning the vehicle never closed in on another."""
    return col("min_ttc").eqNullSafe(0.0) & col("max_ttc").eqNullSafe(0.0)


def is_alert(tolerance: Column | float) -> Column:
    """Return whether ``risk`` is strictly above the tolerance. NaN and null never alert."""
    return exceeds(col("risk"), tolerance)
