"""DuckDB SQL for the exact outputs of ``danger``. Model scores are checked by held-out accuracy."""

from gapwatch.plans.common_sql import VEHICLE_RISKS

MAJORITY_VERDICTS = """
SELECT recording_id, id, abs(recording_id % 2)::INT AS fold,
       avg(verdicts.dangerous::INT) > 0.5 AS dangerous
FROM (SELECT DISTINCT recording_id, id FROM tracks)
LEFT JOIN vehicle_reviews verdicts USING (recording_id, id)
GROUP BY recording_id, id
"""

ALERT_ACCURACY_BY_TOLERANCE = f"""
SELECT tolerance::DOUBLE AS risk_tolerance, count(dangerous) AS judged,
       count(*) FILTER (dangerous) AS judged_dangerous,
       count(*) FILTER (risk > tolerance) AS alerts,
       count(*) FILTER (risk > tolerance AND dangerous) AS confirmed,
       confirmed / nullif(alerts, 0) AS precision, confirmed / nullif(judged_dangerous, 0) AS recall
FROM (VALUES (0.5), (1), (2), (3), (5), (10)) settings(tolerance)
LEFT JOIN ({VEHICLE_RISKS} JOIN ({MAJORITY_VERDICTS}) USING (recording_id, id))
  ON dangerous IS NOT NULL
GROUP BY tolerance
"""
