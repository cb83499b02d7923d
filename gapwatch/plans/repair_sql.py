"""DuckDB SQL equivalents of ``repair``."""

from gapwatch.plans.common_sql import DEDUPLICATED_FRAMES

FILL_FRAME_GAPS = f"""
WITH frames AS {DEDUPLICATED_FRAMES},
gaps AS (
    SELECT a.*, b AS later, b.frame - a.frame AS span, unnest(range(1, span)) AS step
    FROM frames a ASOF JOIN frames b
      ON a.recording_id = b.recording_id AND a.id = b.id AND a.frame < b.frame
    WHERE span <= 6)
SELECT recording_id, id, frame, x, y, x_velocity, x_acceleration, lane_id, false AS filled
FROM frames
UNION ALL
SELECT recording_id, id, frame + step, x + (later.x - x) * step / span,
       y + (later.y - y) * step / span, x_velocity + (later.x_velocity - x_velocity) * step / span,
       x_acceleration + (later.x_acceleration - x_acceleration) * step / span, lane_id, true
FROM gaps
"""

SMOOTH_KINEMATICS = f"""
SELECT recording_id, id, frame, (count(*) OVER nearby)::INT AS window_rows,
       median(x_velocity) OVER nearby AS smooth_velocity,
       avg(x_acceleration) OVER nearby AS smooth_acceleration,
       5 * (last_value(x) OVER nearby - first_value(x) OVER nearby)
         / nullif(max(frame) OVER nearby - min(frame) OVER nearby, 0) AS implied_velocity
FROM {DEDUPLICATED_FRAMES}
WINDOW nearby AS (PARTITION BY recording_id, id ORDER BY frame
                  RANGE BETWEEN 2 PRECEDING AND 2 FOLLOWING)
"""

REBUILD_TTC_FROM_POSITIONS = f"""
WITH frames AS (
    SELECT *, x + width / 2 AS centre, if(x_velocity < 0, -1, 1) AS direction FROM {DEDUPLICATED_FRAMES})
SELECT a.recording_id, a.id, a.frame, b.id AS leader_id,
       abs(b.centre - a.centre) - (a.width + b.width) / 2 AS gap,
       gap / nullif(a.direction * (a.x_velocity - b.x_velocity), 0) AS rebuilt_ttc,
       a.preceding_id = coalesce(b.id, 0) AS leader_agrees
FROM frames a LEFT JOIN frames b
  ON a.recording_id = b.recording_id AND a.frame = b.frame AND a.lane_id = b.lane_id
 AND a.direction * b.centre > a.direction * a.centre
QUALIFY row_number() OVER (PARTITION BY a.recording_id, a.id, a.frame
                           ORDER BY a.direction * b.centre, b.id) = 1
"""

STITCH_BROKEN_TRACKS = f"""
WITH RECURSIVE fragments AS (
    SELECT recording_id, id, arg_min(f, frame) AS head, arg_max(f, frame) AS tail
    FROM {DEDUPLICATED_FRAMES} f GROUP BY ALL),
candidates AS (
    SELECT a.recording_id, a.id AS earlier, b.id AS later, b.head.frame - a.tail.frame AS gap,
           abs(b.head.x - (a.tail.x + a.tail.x_velocity * gap / 5)) AS miss
    FROM fragments a JOIN fragments b USING (recording_id)
    WHERE gap BETWEEN 1 AND 6 AND abs(a.tail.y - b.head.y) < 2 AND miss < 2),
joined AS (
    SELECT * FROM candidates
    QUALIFY row_number() OVER (PARTITION BY recording_id, earlier ORDER BY miss, later) = 1
        AND row_number() OVER (PARTITION BY recording_id, later ORDER BY miss, earlier) = 1),
trips AS (
    SELECT recording_id, id, id AS trip_id, 1 AS piece FROM fragments f
    WHERE NOT EXISTS (FROM joined j WHERE j.recording_id = f.recording_id AND later = id)
    UNION ALL
    SELECT t.recording_id, later, trip_id, piece + 1
    FROM trips t JOIN joined j ON j.recording_id = t.recording_id AND earlier = id)
SELECT *, max(piece) OVER (PARTITION BY recording_id, trip_id) AS pieces FROM trips
"""
