"""DuckDB SQL equivalent of ``retention``."""

from gapwatch.plans.common_sql import ALERT_PREDICATE, VEHICLE_RISKS

EXPIRE_OLD_TRACKS = f"""
SELECT recording_id, id, min_ttc IS NOT NULL AS expired, average_velocity, average_acceleration,
       min_ttc, max_ttc, risk, if(min_ttc IS NULL OR {ALERT_PREDICATE}, total_rows, 0) AS rows_left
FROM (SELECT recording_id, id, count(*) AS total_rows FROM tracks GROUP BY ALL)
LEFT JOIN (
    SELECT * FROM {VEHICLE_RISKS} WHERE recording_id IN (
        SELECT recording_id FROM tracks GROUP BY ALL
        HAVING epoch_us(max(loaded_at)) < epoch_us(TIMESTAMP '2024-03-08'))
) USING (recording_id, id)
"""
