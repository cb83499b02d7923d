"""DuckDB SQL for the tail fit in ``fits`` and the inputs to its other two models."""

from gapwatch.plans.common_sql import DEDUPLICATED_FRAMES

TTC_TAIL_FIT = f"""
SELECT site_id, vehicles, exceedances, (1 - ratio) / 2 AS tail_shape,
       mean * (1 + ratio) / 2 AS tail_scale,
       exceedances / vehicles
           * if(tail_shape = 0, exp(-4 / tail_scale),
                pow(greatest(0, 1 + 4 * tail_shape / tail_scale), -1 / tail_shape))
           AS near_crash_chance
FROM (SELECT site_id, count(*) AS vehicles, count(excess) AS exceedances, avg(excess) AS mean,
             if(exceedances >= 10 AND count(DISTINCT excess) > 1,
                mean * mean / var_samp(excess), NULL) AS ratio
      FROM (SELECT recording_id, 5 - min(ttc) FILTER (ttc > 0 AND ttc < 5) AS excess
            FROM {DEDUPLICATED_FRAMES} GROUP BY recording_id, id)
      JOIN recordings USING (recording_id) WHERE site_id IS NOT NULL GROUP BY site_id)
"""

FOLLOWING_SAMPLES = f"""
SELECT site_id, dhw, abs(x_velocity) AS speed, speed - abs(preceding_x_velocity) AS closing,
       x_acceleration * sign(x_velocity) AS response
FROM {DEDUPLICATED_FRAMES} JOIN recordings USING (recording_id)
WHERE site_id IS NOT NULL AND preceding_id <> 0 AND thw > 0 AND thw < 3
"""

SUMMARY_VECTORS = """
SELECT id, abs(average_velocity), average_acceleration, ln(min_ttc), ln(max_ttc)
FROM (SELECT DISTINCT * FROM stored_summaries)
WHERE min_ttc > 0 AND max_ttc > 0 AND isfinite(min_ttc) AND isfinite(max_ttc)
  AND isfinite(average_velocity) AND isfinite(average_acceleration)
"""
