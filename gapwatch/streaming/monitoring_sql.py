"""DuckDB SQL equivalents of the ``monitoring`` queries."""

from gapwatch.plans.common_sql import ALERT_PREDICATE, DECODED_SUMMARIES, VALID_RISKS

_ON_TIME_RISKS = f"""(
    SELECT DISTINCT * FROM {VALID_RISKS} WHERE epoch_us(arrived_at) - epoch_us(sent_at) <= 600e6)"""

STREAM_HOURLY_RISK = f"""
SELECT to_timestamp(floor(epoch_us(sent_at) / 3600e6) * 3600) AS window_start,
       count(*) AS messages, count(*) FILTER (risk > 1) AS alerts, avg(risk) AS mean_risk,
       max(risk) AS max_risk
FROM {_ON_TIME_RISKS} WHERE isfinite(risk) GROUP BY ALL
"""

STREAM_ALERT_SESSIONS = f"""
WITH pauses AS (
    SELECT *, epoch_us(sent_at) - epoch_us(lag(sent_at) OVER (PARTITION BY id ORDER BY sent_at))
              AS pause
    FROM {_ON_TIME_RISKS} WHERE {ALERT_PREDICATE})
SELECT id, min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at, count(*) AS alerts,
       max(risk) AS max_risk
FROM (SELECT *, count(*) FILTER (pause > 600e6) OVER (PARTITION BY id ORDER BY sent_at) AS incident
      FROM pauses)
GROUP BY id, incident
"""

STREAM_SCORING_LAG = f"""
SELECT s.message_id, s.id, r.message_id AS risk_message_id,
       (epoch_us(r.arrived_at) - epoch_us(s.arrived_at)) / 1e6 AS lag_s
FROM {DECODED_SUMMARIES} s LEFT JOIN {VALID_RISKS} r
  ON r.id = s.id AND epoch_us(r.arrived_at) - epoch_us(s.arrived_at) BETWEEN 0 AND 600e6
WHERE s.average_velocity IS NOT NULL AND s.min_ttc <> 0
QUALIFY row_number() OVER (PARTITION BY s.message_id ORDER BY r.arrived_at, r.message_id) = 1
"""
