"""DuckDB reference SQL for ``manoeuvres``."""

from gapwatch.plans.common_sql import DEDUPLICATED_FRAMES

_LANE_CHANGE_ROWS = """(
    SELECT *, lag(lane_id) OVER track AS from_lane, lag(ttc) OVER track AS ttc_before FROM frames
    WINDOW track AS (PARTITION BY recording_id, id ORDER BY frame)
    QUALIFY frame - lag(frame) OVER track <= 5 AND from_lane <> lane_id)"""

LANE_CHANGES = f"""
WITH frames AS {DEDUPLICATED_FRAMES}
SELECT recording_id, id, frame, from_lane, lane_id AS to_lane, abs(x_velocity) AS speed,
       ttc_before, ttc AS ttc_after
FROM {_LANE_CHANGE_ROWS}
"""

CUT_IN_EVENTS = f"""
WITH frames AS {DEDUPLICATED_FRAMES}
SELECT c.recording_id, c.id, c.frame, f.id AS follower_id, f.thw AS follower_thw,
       min(later.ttc) FILTER (later.ttc > 0) AS follower_min_ttc,
       greatest(0, max(-later.x_acceleration * sign(later.x_velocity))) AS follower_max_braking
FROM {_LANE_CHANGE_ROWS} c
JOIN frames f ON f.recording_id = c.recording_id AND f.frame = c.frame AND f.id = c.following_id
JOIN frames later ON later.recording_id = f.recording_id AND later.id = f.id
WHERE c.following_id NOT IN (0, c.id) AND f.preceding_id = c.id AND f.thw > 0 AND f.thw < 2
  AND later.frame BETWEEN c.frame AND c.frame + 15
GROUP BY ALL
"""

OVERTAKES = f"""
WITH frames AS (SELECT *, x + width / 2 AS centre FROM {DEDUPLICATED_FRAMES}),
moves AS (
    SELECT a.*, b.centre AS was_at, sign(a.x_velocity) AS way
    FROM frames a JOIN frames b
      ON b.recording_id = a.recording_id AND b.id = a.id AND b.frame = a.frame - 1)
SELECT recording_id, a.id, b.id AS passed_id, frame, a.lane_id, b.lane_id AS passed_lane_id,
       abs(a.x_velocity) - abs(b.x_velocity) AS speed_difference
FROM moves a JOIN moves b USING (recording_id, frame, way)
WHERE a.lane_id <> b.lane_id
  AND way * a.centre > way * b.centre AND way * a.was_at <= way * b.was_at
"""
