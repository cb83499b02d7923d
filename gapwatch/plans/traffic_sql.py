"""DuckDB SQL equivalents of the queries in ``traffic``."""

from gapwatch.plans.common_sql import CRITICAL_TTC_PREDICATE, DEDUPLICATED_FRAMES

VEHICLE_SPEED_AND_TIME = f"""
SELECT recording_id, id, min(frame) AS first_frame, max(frame) AS last_frame,
       count(*) / 5 AS seconds_seen, max(abs(x_velocity)) AS top_speed,
       avg(abs(x_velocity)) AS average_speed,
       avg(x_acceleration * sign(x_velocity)) AS average_acceleration
FROM {DEDUPLICATED_FRAMES} GROUP BY ALL
"""

ASSEMBLE_TRAJECTORIES = f"""
SELECT recording_id, id, count(*) AS points, list(frame ORDER BY frame) AS frames,
       list(x ORDER BY frame) AS xs, list(y ORDER BY frame) AS ys,
       list(x_velocity ORDER BY frame) AS x_velocities, list(ttc ORDER BY frame) AS ttcs
FROM {DEDUPLICATED_FRAMES} GROUP BY ALL
"""

LANE_FLOW_DENSITY = f"""
SELECT recording_id, lane_id, floor(frame / 50)::BIGINT AS time_cell,
       floor(x / 100)::BIGINT AS road_cell, 0.2::DOUBLE * count(*) AS density_per_km,
       0.72 * sum(abs(x_velocity)) AS flow_per_hour, avg(abs(x_velocity)) AS mean_speed,
       avg({CRITICAL_TTC_PREDICATE}::INT) AS critical_share
FROM {DEDUPLICATED_FRAMES} GROUP BY ALL
"""

TRAFFIC_JAMS = f"""
WITH RECURSIVE slow AS (SELECT * FROM ({LANE_FLOW_DENSITY}) WHERE mean_speed < 15),
reached AS (
    SELECT recording_id, lane_id, time_cell, road_cell, [time_cell, road_cell] AS origin FROM slow
    UNION
    SELECT s.recording_id, s.lane_id, s.time_cell, s.road_cell, origin
    FROM reached r JOIN slow s ON s.recording_id = r.recording_id AND s.lane_id = r.lane_id
    WHERE abs(s.time_cell - r.time_cell) + abs(s.road_cell - r.road_cell) = 1)
SELECT recording_id, lane_id, origin[1] AS first_time_cell, origin[2] AS first_road_cell,
       max(time_cell) AS last_time_cell, min(road_cell) AS lowest_road_cell,
       max(road_cell) AS highest_road_cell, count(*) AS cells,
       max(density_per_km) AS peak_density_per_km,
       sum(mean_speed * density_per_km) / sum(density_per_km) AS mean_speed,
       sum(critical_share * density_per_km) / sum(density_per_km) AS critical_share
FROM slow NATURAL JOIN (SELECT * EXCLUDE (origin), min(origin) AS origin FROM reached GROUP BY ALL)
GROUP BY ALL
"""

DETECTOR_HEADWAYS = f"""
WITH frames AS (SELECT *, x + width / 2 AS centre FROM {DEDUPLICATED_FRAMES})
SELECT *, passed_s - lag(passed_s) OVER (PARTITION BY recording_id, lane_id, detector_x
                                         ORDER BY passed_s, id, frame) AS headway_s
FROM (SELECT a.recording_id, a.id, a.frame, a.lane_id, detector_x,
             (a.frame - (a.centre - detector_x) / (a.centre - b.centre)) / 5 AS passed_s,
             abs(a.x_velocity) AS speed
      FROM frames a, frames b, (VALUES (50e0), (150e0), (250e0)) detectors(detector_x)
      WHERE b.recording_id = a.recording_id AND b.id = a.id AND b.frame = a.frame - 1
        AND (b.centre < detector_x) <> (a.centre < detector_x))
"""
