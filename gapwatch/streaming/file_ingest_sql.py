"""DuckDB SQL reference query for ``file_ingest``."""

from gapwatch.plans.common_sql import PARSED_LINES

STREAM_INGEST_TRACK_FILES = f"""
SELECT file_name, count(*) AS total_lines, count(*) - count(bad_field) AS accepted,
       count(bad_field) AS rejected, count(DISTINCT id) FILTER (bad_field IS NULL) AS vehicles
FROM {PARSED_LINES} GROUP BY file_name
"""
