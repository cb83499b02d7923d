"""Brute-force DuckDB reference query for ``similarity``."""

from gapwatch.plans.common_sql import DEDUPLICATED_FRAMES

_SQUARED_DISTANCE = " + ".join(
    f"(a.speeds[{index}] - b.speeds[{index}]) ** 2" for index in range(1, 11)
)

SIMILAR_SPEED_PROFILES = f"""
WITH profiles AS (
    SELECT recording_id, id, [track[1 + i * (len(track) - 1) // 9] FOR i IN range(10)] AS speeds
    FROM (SELECT recording_id, id, list(abs(x_velocity) ORDER BY frame) AS track FROM {DEDUPLICATED_FRAMES}
          GROUP BY ALL HAVING count(*) >= 10)),
pairs AS (
    SELECT a.recording_id, a.id, b.recording_id AS match_recording_id, b.id AS match_id,
           sqrt({_SQUARED_DISTANCE}) AS distance
    FROM profiles a JOIN profiles b ON (a.recording_id, a.id) <> (b.recording_id, b.id))
SELECT recording_id, id,
       row_number() OVER (PARTITION BY recording_id, id
                          ORDER BY distance, match_recording_id, match_id)::INT AS match_rank,
       match_recording_id, match_id, distance
FROM pairs QUALIFY match_rank <= 5
"""
