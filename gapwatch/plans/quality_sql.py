"""DuckDB SQL equivalents of ``quality``."""

from gapwatch.plans.common_sql import (
    DEDUPLICATED_FRAMES,
    TRACK_COLUMNS,
    FINITE_MEASUREMENTS_PREDICATE,
    summaries,
)
from gapwatch.schemas import MEASUREMENT_COLUMNS, NEIGHBOUR_COLUMNS, SUMMARY_SCHEMA

RECORDING_QUALITY_REPORT = f"""
WITH sightings AS (
    SELECT recording_id, id, frame, count(*) AS copies,
           count(DISTINCT ({TRACK_COLUMNS})) AS versions,
           count(*) FILTER (NOT ({FINITE_MEASUREMENTS_PREDICATE})) AS nonfinite,
           lead(frame) OVER (PARTITION BY recording_id, id ORDER BY frame) - frame AS step,
           count(DISTINCT recording_id) OVER (PARTITION BY id) AS seen_in
    FROM tracks GROUP BY recording_id, id, frame)
SELECT recording_id, sum(copies)::BIGINT AS total_rows, count(DISTINCT id) AS vehicles,
       total_rows - count(*) AS surplus_rows, count(*) FILTER (versions > 1) AS conflicting_frames,
       sum(nonfinite)::BIGINT AS nonfinite_rows, count(*) FILTER (step > 1) AS frame_gaps,
       count(DISTINCT id) FILTER (seen_in > 1) AS shared_ids,
       recording_id IN (SELECT recording_id FROM recordings) AS catalogued
FROM sightings GROUP BY recording_id
"""

TRACK_COLUMN_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, count(*) FILTER (isnan(v)) AS nan_count,
           count(*) FILTER (isinf(v)) AS infinite_count, count(finite) AS finite_count,
           count(*) FILTER (v = 0) AS zero_count, min(finite) AS min_value,
           max(finite) AS max_value, avg(finite) AS mean_value, stddev_pop(finite) AS std_value
    FROM (SELECT {name} AS v, if(isfinite(v), v, NULL) AS finite FROM tracks)"""
    for name in MEASUREMENT_COLUMNS
)

NEIGHBOUR_LINK_AUDIT = f"""
WITH frames AS {DEDUPLICATED_FRAMES},
links AS (UNPIVOT frames ON {", ".join(NEIGHBOUR_COLUMNS)} INTO NAME link_column VALUE target),
judged AS (
    SELECT l.recording_id, link_column,
           CASE WHEN target = l.id THEN 'self' WHEN t.id IS NULL THEN 'dangling'
                WHEN abs(l.lane_id - t.lane_id)
                     = if(link_column IN ('preceding_id', 'following_id'), 0, 1) THEN 'sound'
                ELSE 'wrong' END AS verdict
    FROM links l LEFT JOIN frames t
      ON t.recording_id = l.recording_id AND t.frame = l.frame AND t.id = target
    WHERE target <> 0)
SELECT recording_id, link_column, count(*) AS links,
       count(*) FILTER (verdict = 'self') AS self_links,
       count(*) FILTER (verdict = 'dangling') AS dangling,
       count(*) FILTER (verdict = 'wrong') AS wrong_lane,
       count(*) FILTER (verdict = 'sound') AS sound
FROM judged GROUP BY ALL
"""

_METRICS_MATCH_PREDICATE = " AND ".join(
    f"coalesce(s.{name} = n.{name} OR abs(s.{name} - n.{name}) <= 1e-9, false)"
    for name in SUMMARY_SCHEMA.names[1:]
)
_SUMMARY_ALERT_PREDICATE = "coalesce(nullif(abs(average_velocity / nullif(min_ttc, 0)), 'NaN'::DOUBLE) > 1, false)"

STALE_SUMMARIES = f"""
SELECT n.id, if(count(s.id) = 0, 'missing', 'outdated') AS fault,
       coalesce(bool_or(s.alerts), false) AS alerts_as_stored, n.alerts AS alerts_now
FROM (SELECT *, {_SUMMARY_ALERT_PREDICATE} AS alerts FROM {summaries()}) n
LEFT JOIN (SELECT *, {_SUMMARY_ALERT_PREDICATE} AS alerts FROM stored_summaries) s ON s.id = n.id
GROUP BY n.id, n.alerts HAVING NOT bool_and({_METRICS_MATCH_PREDICATE})
"""
