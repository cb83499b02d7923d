"""DuckDB SQL equivalents of ``messages``, excluding payloads, whose serialisation may vary."""

PUBLISHED_SUMMARIES = "SELECT * FROM stored_summaries"

TOPIC_DELIVERY_REPORT = """
SELECT topic, make_timestamp(epoch_us(arrived_at))::DATE AS arrival_day, count(*) AS messages,
       sum(copies - 1)::BIGINT AS redeliveries,
       count(*) FILTER (delay IS NULL OR delay > 600) AS late,
       quantile_cont(delay, 0.5) AS median_delay_s, quantile_cont(delay, 0.99) AS p99_delay_s
FROM (SELECT topic, message_id, arrived_at,
             (epoch_us(arrived_at) - epoch_us(sent_at)) / 1e6 AS delay, count(*) AS copies
      FROM (SELECT 'summary' AS topic, * FROM summary_messages
            UNION ALL SELECT 'risk', * FROM risk_messages)
      GROUP BY ALL)
GROUP BY ALL
"""
