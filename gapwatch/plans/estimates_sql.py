"""DuckDB reference SQL for the exact result in ``estimates``.

Sketch-based results are checked against error bounds instead.
"""

HEAVY_VEHICLE_IDS = """
SELECT id, count(*) AS estimated_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM tracks GROUP BY id QUALIFY estimated_rows * 200 >= total_rows
"""
