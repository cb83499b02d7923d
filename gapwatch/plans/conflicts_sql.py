"""DuckDB reference queries for ``conflicts``."""

from gapwatch.plans.common_sql import (
    CRITICAL_TTC_PREDICATE,
    DEDUPLICATED_FRAMES,
    VEHICLE_RISKS,
)
from gapwatch.schemas import NEIGHBOUR_COLUMNS

LOW_TTC_EPISODES = f"""
SELECT recording_id, id, min(frame) AS start_frame, max(frame) AS end_frame,
       count(*) / 5 AS duration_s, min(ttc) AS min_ttc,
       first(frame ORDER BY ttc, frame) AS worst_frame,
       first(preceding_id ORDER BY ttc, frame) AS preceding_id
FROM (SELECT *, frame - row_number() OVER (PARTITION BY recording_id, id ORDER BY frame) AS run
      FROM {DEDUPLICATED_FRAMES} WHERE {CRITICAL_TTC_PREDICATE})
GROUP BY recording_id, id, run
"""

TTC_EXPOSURE = f"""
SELECT recording_id, id, count(*) / 5 AS observed_s, count(*) FILTER {CRITICAL_TTC_PREDICATE} / 5 AS exposed_s,
       coalesce(sum(0.2 * (3 - ttc)) FILTER {CRITICAL_TTC_PREDICATE}, 0) AS integrated_ttc,
       count(*) FILTER (thw > 0 AND thw < 1) / 5 AS tailgating_s, risk
FROM {DEDUPLICATED_FRAMES} JOIN {VEHICLE_RISKS} USING (recording_id, id) GROUP BY recording_id, id, risk
"""

NEAR_MISS_PAIRS = f"""
WITH boxes AS (SELECT * FROM {DEDUPLICATED_FRAMES} WHERE width >= 0 AND height >= 0)
SELECT recording_id, id_a, id_b, count(*) AS close_frames, min(frame) AS first_frame,
       max(frame) AS last_frame, min(distance) AS min_distance
FROM (SELECT recording_id, frame, a.id AS id_a, b.id AS id_b,
             greatest(0, a.x - (b.x + b.width), b.x - (a.x + a.width)) AS dx,
             greatest(0, a.y - (b.y + b.height), b.y - (a.y + a.height)) AS dy,
             sqrt(dx * dx + dy * dy) AS distance
      FROM boxes a JOIN boxes b USING (recording_id, frame) WHERE a.id < b.id)
WHERE distance < 1.005 GROUP BY ALL
"""

CONFLICT_CLUSTERS = """
WITH RECURSIVE closing AS (
    SELECT recording_id, id, preceding_id AS partner FROM tracks
    WHERE ttc > 0 AND ttc < 10 AND preceding_id NOT IN (0, id)),
ties AS (SELECT * FROM (FROM closing UNION SELECT recording_id, partner, id FROM closing)),
reached AS (
    SELECT recording_id, id, id AS member FROM ties
    UNION
    SELECT r.recording_id, r.id, partner
    FROM reached r JOIN ties t ON t.recording_id = r.recording_id AND t.id = member)
SELECT recording_id, id, count(DISTINCT partner) AS partners, min(member) AS cluster_id,
       count(DISTINCT member) AS cluster_size
FROM reached JOIN ties USING (recording_id, id) GROUP BY ALL
"""

EXTRACT_ALERT_SCENARIOS = f"""
WITH frames AS {DEDUPLICATED_FRAMES},
egos AS (
    SELECT recording_id, id, min(frame) AS critical_frame
    FROM {VEHICLE_RISKS} JOIN tracks USING (recording_id, id)
    WHERE risk > 1 AND ttc = min_ttc GROUP BY ALL),
around AS (
    SELECT *, id AS ego FROM egos JOIN frames USING (recording_id, id)
    WHERE abs(frame - critical_frame) <= 10),
parts AS (UNPIVOT around ON ego, {", ".join(NEIGHBOUR_COLUMNS)} INTO NAME relation VALUE member)
SELECT p.recording_id, p.id AS ego_id, critical_frame, p.frame, relation, f.id, f.x, f.y,
       f.x_velocity
FROM parts p JOIN frames f
  ON f.recording_id = p.recording_id AND f.frame = p.frame AND f.id = member
WHERE relation = 'ego' OR member <> 0
"""
