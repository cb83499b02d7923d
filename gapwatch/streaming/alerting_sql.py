"""DuckDB SQL reference queries for ``alerting``."""

from gapwatch.plans.common_sql import (
    DECODED_SUMMARIES,
    VALID_RISKS,
    alerts,
    risk_scores,
)

SCORE_RISK_STREAM = f"SELECT * FROM {risk_scores(DECODED_SUMMARIES)}"

STORE_ALERTS_STREAM = alerts(VALID_RISKS)

STREAM_SUMMARIES_TO_ALERTS = alerts(risk_scores(DECODED_SUMMARIES))

REJECTED_DELIVERIES = f"""
SELECT 'summary' AS topic, message_id, payload
FROM summary_messages ANTI JOIN (
    SELECT * FROM {DECODED_SUMMARIES}
    WHERE average_velocity IS NOT NULL AND (min_ttc <> 0 OR min_ttc = 0 AND max_ttc = 0)
) USING (message_id)
UNION ALL
SELECT 'risk', message_id, payload FROM risk_messages ANTI JOIN {VALID_RISKS} USING (message_id)
"""
