"""DuckDB reference queries for the prediction targets in ``forecasts``."""

from gapwatch.plans.common_sql import CRITICAL_TTC_PREDICATE, DEDUPLICATED_FRAMES

_LOOKAHEAD_SUBQUERY = f"""(
    SELECT *, abs(recording_id % 2)::INT AS fold, bool_or({CRITICAL_TTC_PREDICATE}) OVER ahead AS turns_critical,
           list(lane_id) OVER ahead AS coming_lanes, last_value(x) OVER ahead AS actual_x
    FROM {DEDUPLICATED_FRAMES}
    WINDOW ahead AS (PARTITION BY recording_id, id ORDER BY frame
                     RANGE BETWEEN 1 FOLLOWING AND 10 FOLLOWING)
    QUALIFY count(*) OVER ahead = 10)"""

COMING_CRITICAL_SPELLS = f"""
SELECT recording_id, id, frame, fold, turns_critical FROM {_LOOKAHEAD_SUBQUERY} WHERE NOT {CRITICAL_TTC_PREDICATE}
"""

COMING_LANE_CHANGES = f"""
SELECT recording_id, id, frame, fold, list_distinct(coming_lanes) <> [lane_id] AS changes_lane
FROM {_LOOKAHEAD_SUBQUERY}
"""

COMING_POSITIONS = f"""
SELECT recording_id, id, frame, fold, actual_x, x + 2 * x_velocity AS baseline_x FROM {_LOOKAHEAD_SUBQUERY}
"""
