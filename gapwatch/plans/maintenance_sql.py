"""DuckDB reference SQL for ``maintenance``."""

from gapwatch.plans.common_sql import (
    DEDUPLICATED_FRAMES,
    LOADED_TRACK_COLUMNS,
    TRACK_COLUMNS,
    VALID_LINES,
    summaries,
)

COMPACT_TRACK_FRAMES = f"SELECT * FROM {DEDUPLICATED_FRAMES}"

MERGE_TRACK_DELIVERIES = f"""
WITH delivered AS (
    SELECT *, delivered_at AS loaded_at FROM {VALID_LINES}
    QUALIFY row_number() OVER (PARTITION BY recording_id, id, frame
                               ORDER BY delivered_at DESC, file_name DESC, line_no DESC) = 1),
applied AS (
    SELECT {LOADED_TRACK_COLUMNS} FROM delivered d
    WHERE NOT EXISTS (FROM tracks t WHERE t.recording_id = d.recording_id AND t.id = d.id
                                      AND t.frame = d.frame AND t.loaded_at >= d.loaded_at))
SELECT * FROM tracks ANTI JOIN applied USING (recording_id, id, frame)
UNION ALL SELECT * FROM applied
"""

UPSERT_VEHICLE_SUMMARIES = f"""
WITH delivered AS (SELECT {TRACK_COLUMNS} FROM {VALID_LINES}),
touched AS (
    SELECT {TRACK_COLUMNS} FROM tracks SEMI JOIN delivered USING (id)
    UNION ALL SELECT * FROM delivered)
SELECT *, if(id IN (SELECT id FROM stored_summaries), 'updated', 'inserted') AS change_kind
FROM {summaries("touched")}
UNION ALL SELECT *, 'untouched' FROM stored_summaries ANTI JOIN delivered USING (id)
"""

ARCHIVE_TRACKS_BY_SITE_DAY = """
SELECT site_id, make_timestamp(epoch_us(started_at))::DATE AS start_day, count(*) AS total_rows,
       count(DISTINCT recording_id) AS recordings, count(DISTINCT (recording_id, id)) AS vehicles,
       max(loaded_at) AS last_loaded_at
FROM tracks LEFT JOIN recordings USING (recording_id) GROUP BY ALL
"""
