"""DuckDB SQL equivalents of ``scoring``."""

from gapwatch.plans.common_sql import (
    ALERT_PREDICATE,
    VEHICLE_RISKS,
    alerts,
    risk_scores,
    summaries,
)

TRACKS_TO_ALERTS = alerts(risk_scores(summaries()))

RECORDING_VEHICLE_RISK = f"SELECT *, {ALERT_PREDICATE} AS alerted FROM {VEHICLE_RISKS}"

BACKFILL_RISK_SCORES = f"""
SELECT id,
       CASE WHEN average_velocity IS NULL OR min_ttc IS NULL THEN 'rejected'
            WHEN min_ttc = 0 AND max_ttc = 0 THEN 'filtered'
            WHEN min_ttc = 0 THEN 'rejected'
            WHEN {ALERT_PREDICATE} THEN 'alert' ELSE 'scored' END AS outcome,
       risk, abs(average_velocity) AS speed, min_ttc
FROM (SELECT *, abs(average_velocity / nullif(min_ttc, 0)) AS risk FROM stored_summaries)
"""

RISK_PERCENTILE_RANKS = f"""
SELECT id, risk, rank() OVER (ORDER BY risk DESC) AS risk_rank,
       100 * cume_dist() OVER (ORDER BY risk) AS risk_percent
FROM (SELECT id, max(risk) AS risk FROM {risk_scores("stored_summaries")}
      WHERE NOT isnan(risk) GROUP BY id)
"""
