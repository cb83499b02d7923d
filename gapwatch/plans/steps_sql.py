"""DuckDB SQL equivalents of the queries in ``steps``."""

from gapwatch.plans.common_sql import (
    ALERT_PREDICATE,
    SUMMARY_FIELDS,
    TRACK_COLUMNS,
    VALID_LINES,
    alerts,
    fates,
    fences,
    risk_scores,
    summaries,
)

SCAN_TEXT_LINES = "SELECT file_name, line_no, line FROM track_lines"

DROP_MALFORMED_ROWS = f"SELECT file_name, line_no, {TRACK_COLUMNS} FROM {VALID_LINES}"

PROJECT_TRACKS = f"SELECT {TRACK_COLUMNS} FROM tracks"

WRITE_TRACKS_TABLE = PROJECT_TRACKS

GROUP_BY_VEHICLE = """
SELECT id, count(*) AS readings, count(DISTINCT recording_id) AS recordings FROM tracks GROUP BY id
"""

TTC_QUARTILES = f"SELECT id, q1, q3 FROM {fences()}"

TTC_FENCES = f"SELECT id, iqr, lower_fence, upper_fence FROM {fences()}"

FILTER_NEGATIVE_TTC = f"{PROJECT_TRACKS} WHERE ttc >= 0 AND NOT isnan(ttc)"

KEPT_FRAME_COUNT = f"""
SELECT id, count(*) FILTER (fate = 'kept') AS kept_frames FROM {fates()} GROUP BY id
"""

KINEMATIC_MEANS = (
    f"SELECT id, average_velocity, average_acceleration FROM {summaries()}"
)

NONZERO_TTC_EXTREMES = f"SELECT id, min_ttc, max_ttc FROM {summaries()}"

EMPTY_GROUP_DEFAULTS = f"""
SELECT id, 0e0 AS average_velocity, 0e0 AS average_acceleration, 0e0 AS min_ttc, 0e0 AS max_ttc
FROM ({KEPT_FRAME_COUNT}) WHERE kept_frames = 0
"""

WRITE_SUMMARY_TABLE = f"SELECT * FROM {summaries()}"

SCAN_SUMMARY_TABLE = "SELECT * FROM stored_summaries"

DECODE_JSON_MESSAGES = f"SELECT * EXCLUDE (sent_at, arrived_at) FROM {SUMMARY_FIELDS}"

FILTER_SCORABLE = f"{SCAN_SUMMARY_TABLE} WHERE max_ttc <> 0 OR min_ttc <> 0"

RISK_SCORE = "SELECT id, abs(average_velocity / nullif(min_ttc, 0)) AS risk FROM stored_summaries"

PROJECT_RISK_EVENT = f"SELECT * FROM {risk_scores('stored_summaries')}"

ABSOLUTE_SPEED = f"SELECT id, average_velocity FROM {risk_scores('stored_summaries')}"

FILTER_RISK_THRESHOLD = f"{PROJECT_RISK_EVENT} WHERE {ALERT_PREDICATE}"

PROJECT_ALERTS = alerts(risk_scores("stored_summaries"))
