"""Stateless streaming jobs that score summaries, store alerts and dead-letter rejected messages.

Every message is processed, including redeliveries, and a malformed payload never fails a job.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gapwatch.functions.json_messages import encode_messages
from gapwatch.functions.risk import DEFAULT_TOLERANCE
from gapwatch.plans.messages import (
    decode_summary_messages,
    find_rejected_messages,
    decode_valid_risks,
)
from gapwatch.plans.scoring import select_alerts, score
from gapwatch.schemas import ALERT_SCHEMA, LONG, RISK_SCHEMA, STRING, schema
from gapwatch.sources.replay import recorded_topic
from gapwatch.sources.scratch import scratch_path
from gapwatch.sources.tables import Table, read_table
from gapwatch.sources.topics import FolderTopic, Topic
from gapwatch.streaming.runner import start, start_append_stream

DEAD_LETTER_SCHEMA = schema(
    topic=STRING, message_id=LONG, payload=STRING, reason=STRING
)


def start_scoring(
    spark: SparkSession,
    summary_topic: Topic,
    risk_topic: Topic,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start the scoring job: publish one risk message per summary that has a time to collision."""
    risks = score(decode_summary_messages(summary_topic.read_stream(spark)))
    return start(
        risk_topic.stream_writer(encode_messages(risks, RISK_SCHEMA)),
        checkpoint,
        interval,
    )


def start_alerting(
    spark: SparkSession,
    risk_topic: Topic,
    alerts_name: str,
    tolerance: float,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start the alert job: append risk messages above the tolerance to the alerts table."""
    alerts = select_alerts(decode_valid_risks(risk_topic.read_stream(spark)), tolerance)
    return start_append_stream(
        alerts, Table(spark, alerts_name, ALERT_SCHEMA), checkpoint, interval
    )


def start_direct_alerting(
    spark: SparkSession,
    summary_topic: Topic,
    alerts_name: str,
    tolerance: float,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Score and alert in one job, for deployments where the risk topic has no other consumers."""
    alerts = select_alerts(
        score(decode_summary_messages(summary_topic.read_stream(spark))), tolerance
    )
    return start_append_stream(
        alerts, Table(spark, alerts_name, ALERT_SCHEMA), checkpoint, interval
    )


def start_dead_letters(
    spark: SparkSession,
    summary_topic: Topic,
    risk_topic: Topic,
    dead_letters_name: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append messages rejected by scoring or alerting to a dead-letter table."""
    rejected = find_rejected_messages(
        summary_topic.read_stream(spark), risk_topic.read_stream(spark)
    )
    table = Table(spark, dead_letters_name, DEAD_LETTER_SCHEMA)
    return start_append_stream(rejected, table, checkpoint, interval)


def score_risk_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scoring job over the summary topic, and return the decoded risk messages."""
    summary_topic = recorded_topic(data_dir, "summary_messages")
    risk_topic = FolderTopic(scratch_path(spark))
    start_scoring(
        spark, summary_topic, risk_topic, scratch_path(spark)
    ).awaitTermination()
    return decode_valid_risks(risk_topic.read(spark)).select(*RISK_SCHEMA.names)


def store_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the alert job over the risk topic, and return the alerts table."""
    topic = recorded_topic(data_dir, "risk_messages")
    alerts_path = scratch_path(spark)
    start_alerting(
        spark, topic, alerts_path, DEFAULT_TOLERANCE, scratch_path(spark)
    ).awaitTermination()
    return read_table(spark, alerts_path, ALERT_SCHEMA)


def stream_summaries_to_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the summary topic directly into an alerts table, bypassing the risk topic."""
    topic = recorded_topic(data_dir, "summary_messages")
    alerts_path = scratch_path(spark)
    query = start_direct_alerting(
        spark, topic, alerts_path, DEFAULT_TOLERANCE, scratch_path(spark)
    )
    query.awaitTermination()
    return read_table(spark, alerts_path, ALERT_SCHEMA)


def quarantine_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route invalid messages from both topics to a dead-letter table, with a rejection reason."""
    topics = [
        recorded_topic(data_dir, name) for name in ("summary_messages", "risk_messages")
    ]
    dead_letters_path = scratch_path(spark)
    start_dead_letters(
        spark, *topics, dead_letters_path, scratch_path(spark)
    ).awaitTermination()
    return read_table(spark, dead_letters_path, DEAD_LETTER_SCHEMA)
