"""DuckDB reference SQL for ``drills``."""

from gapwatch.plans.common_sql import VALID_LINES

INTERRUPTED_RELOAD = f"""
SELECT table_name, id, count(*) FILTER (is_old) AS while_writing,
       count(*) FILTER (is_old) AS after_failure, count(*) FILTER (NOT is_old) AS after_success
FROM (SELECT 'tracks' AS table_name, id, true AS is_old FROM tracks
      UNION ALL SELECT 'summaries', id, true FROM stored_summaries
      UNION ALL SELECT 'tracks', id, false FROM {VALID_LINES}
      UNION ALL SELECT DISTINCT 'summaries', id, false FROM {VALID_LINES})
GROUP BY table_name, id
"""
