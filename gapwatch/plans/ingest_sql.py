"""DuckDB reference SQL for ``ingest``."""

from gapwatch.plans.common_sql import (
    PARSED_LINES,
    TRACK_COLUMNS,
    VALID_LINES,
    summaries,
)

INGEST_TRACKS_CSV = f"SELECT {TRACK_COLUMNS} FROM {VALID_LINES}"

INGEST_AND_SUMMARISE_TRACKS = (
    f"WITH loaded AS {VALID_LINES} SELECT * FROM {summaries('loaded')}"
)

QUARANTINE_TRACK_LINES = rf"""
SELECT file_name, line_no, line,
       CASE WHEN regexp_full_match(line, '[ \t]*') THEN 'blank'
            WHEN field_count < 25 THEN 'too_few_fields' ELSE 'bad_value' END AS reason,
       CASE WHEN reason = 'bad_value' THEN l.bad_field::INT END AS bad_field
FROM {PARSED_LINES} l WHERE l.bad_field IS NOT NULL
"""

EXPORT_TRACKS_JSON = f"SELECT {TRACK_COLUMNS} FROM tracks"
