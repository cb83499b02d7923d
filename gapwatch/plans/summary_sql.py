"""DuckDB SQL equivalents of the queries in ``summary``."""

from gapwatch.plans.common_sql import fates, fences, summaries

VEHICLE_SUMMARY = f"SELECT * FROM {summaries()}"

TTC_QUARTILE_FENCES = f"SELECT * FROM {fences()}"

FILTER_TTC_OUTLIERS = f"""
SELECT recording_id, frame, id, x_velocity, x_acceleration, ttc FROM {fates()} WHERE fate = 'kept'
"""
