"""DuckDB SQL equivalents of the ``relay`` queries."""

from gapwatch.streaming.alerting_sql import (
    STORE_ALERTS_STREAM,
    STREAM_SUMMARIES_TO_ALERTS,
)

READ_TOPIC_STREAM = "SELECT * FROM summary_messages"

WRITE_TOPIC_STREAM = "SELECT payload FROM risk_messages"

APPEND_ALERTS_TABLE = f"{STORE_ALERTS_STREAM} UNION ALL {STREAM_SUMMARIES_TO_ALERTS}"
