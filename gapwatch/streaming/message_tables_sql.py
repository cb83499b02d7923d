"""DuckDB SQL reference queries for ``message_tables``."""

from gapwatch.plans.common_sql import ALERT_PREDICATE, DECODED_SUMMARIES, VALID_RISKS

STREAM_ARCHIVE_SUMMARIES = f"""
SELECT DISTINCT message_id, make_timestamp(epoch_us(arrived_at))::DATE AS arrival_day, id,
       average_velocity, average_acceleration, min_ttc, max_ttc
FROM {DECODED_SUMMARIES}
"""

STREAM_ALERTS_ONCE = f"""
SELECT id::VARCHAR AS id, risk, average_velocity AS avg_vel, min_ttc,
       min(arrived_at) AS first_arrived_at
FROM {VALID_RISKS} WHERE {ALERT_PREDICATE} GROUP BY ALL
"""

STREAM_LATEST_RISK = f"""
SELECT id, message_id, coalesce(sent_at, arrived_at) AS reported_at, risk, average_velocity,
       min_ttc, {ALERT_PREDICATE} AS alerted
FROM {VALID_RISKS}
QUALIFY row_number() OVER (PARTITION BY id ORDER BY reported_at DESC, message_id DESC) = 1
"""
