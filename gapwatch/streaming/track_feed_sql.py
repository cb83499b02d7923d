"""DuckDB SQL equivalents of the ``track_feed`` queries."""

from gapwatch.plans.common_sql import CRITICAL_TTC_PREDICATE, VEHICLE_RISKS

STREAM_VEHICLE_RISK = f"""
SELECT recording_id, id, count(*) AS readings, average_velocity, min_ttc, risk
FROM {VEHICLE_RISKS} JOIN tracks USING (recording_id, id) GROUP BY ALL
"""

STREAM_LOW_TTC_WARNINGS = f"""
WITH critical AS (
    SELECT recording_id, id, frame, min(loaded_at) AS since FROM tracks WHERE {CRITICAL_TTC_PREDICATE}
    GROUP BY ALL),
runs AS (
    SELECT recording_id, id, max(b.since) AS warned_at, a.frame AS start_frame
    FROM critical a JOIN critical b USING (recording_id, id)
    WHERE b.frame - a.frame BETWEEN 0 AND 4 GROUP BY ALL HAVING count(*) = 5)
SELECT * FROM runs
QUALIFY row_number() OVER (PARTITION BY recording_id, id ORDER BY warned_at, start_frame) = 1
"""

STREAM_SITE_SPEEDS = f"""
SELECT site_id, lane_id, to_timestamp((floor(seen_us / 30e6) - earlier) * 30) AS window_start,
       count(*) AS readings, avg(abs(x_velocity)) AS mean_speed,
       count(*) FILTER {CRITICAL_TTC_PREDICATE} AS critical_readings
FROM (SELECT *, epoch_us(started_at) + frame * 200000 AS seen_us, unnest([0, 1]) AS earlier
      FROM tracks JOIN recordings USING (recording_id))
WHERE site_id IS NOT NULL AND isfinite(x_velocity) AND epoch_us(loaded_at) - seen_us <= 600e6
GROUP BY ALL
"""
