"""DuckDB SQL for the driving style features used by ``behaviour``."""

from gapwatch.plans.common_sql import DEDUPLICATED_FRAMES

STYLE_FEATURES = f"""
SELECT recording_id, id, avg(abs(x_velocity)) AS mean_speed,
       stddev_pop(abs(x_velocity)) AS speed_std, avg(abs(x_acceleration)) AS mean_abs_acceleration,
       avg(abs(y_velocity)) AS mean_lateral_speed,
       avg((thw > 0 AND thw < 1)::INT) AS tailgating_share
FROM {DEDUPLICATED_FRAMES} GROUP BY ALL
"""
