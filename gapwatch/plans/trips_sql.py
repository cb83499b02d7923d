"""DuckDB SQL equivalent of the query in ``trips``."""

from gapwatch.plans.common_sql import DEDUPLICATED_FRAMES
from gapwatch.schemas import NEIGHBOUR_COLUMNS


def _trip_id_sql(vehicle_id: str) -> str:
    return f"""coalesce((SELECT trip_id FROM trips t WHERE t.recording_id = f.recording_id
                         AND t.id = {vehicle_id} AND f.frame BETWEEN first_frame AND last_frame), 0)"""


ASSIGN_TRIP_IDS = f"""
WITH marked AS (
    SELECT *, coalesce(frame - lag(frame) OVER (PARTITION BY recording_id, id ORDER BY frame) > 6,
                       true) AS starts
    FROM {DEDUPLICATED_FRAMES}
), trips AS (
    SELECT recording_id, id, min(frame) AS first_frame, max(frame) AS last_frame,
           row_number() OVER (ORDER BY recording_id, min(frame), id) AS trip_id
    FROM (SELECT *, count_if(starts) OVER (PARTITION BY recording_id, id ORDER BY frame) AS stretch
          FROM marked)
    GROUP BY recording_id, id, stretch
)
SELECT recording_id, id, frame, {_trip_id_sql("f.id")} AS trip_id,
       {", ".join(f"{_trip_id_sql(f'nullif(f.{name}, 0)')} AS {name}" for name in NEIGHBOUR_COLUMNS)}
FROM marked f
"""
