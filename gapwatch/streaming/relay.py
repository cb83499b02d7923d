"""Streaming jobs that capture topics, forward payloads and append alerts to a shared table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gapwatch.functions.risk import DEFAULT_TOLERANCE
from gapwatch.schemas import ALERT_SCHEMA, MESSAGE_SCHEMA
from gapwatch.sources.replay import recorded_topic
from gapwatch.sources.scratch import scratch_path
from gapwatch.sources.tables import Table, read_table
from gapwatch.sources.topics import FolderTopic, Topic
from gapwatch.streaming.alerting import start_alerting, start_direct_alerting
from gapwatch.streaming.runner import start, start_append_stream


def start_capture(
    spark: SparkSession,
    topic: Topic,
    log_name: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append every raw message from a topic to a table for later replay."""
    table = Table(spark, log_name, MESSAGE_SCHEMA)
    return start_append_stream(topic.read_stream(spark), table, checkpoint, interval)


def start_forwarding(
    spark: SparkSession,
    source: Topic,
    target: Topic,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Forward every payload from the source topic to the target topic unchanged."""
    payloads = source.read_stream(spark).select("payload")
    return start(target.stream_writer(payloads), checkpoint, interval)


def read_topic_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the summary topic into a table and return the raw messages."""
    topic = recorded_topic(data_dir, "summary_messages")
    log_path = scratch_path(spark)
    start_capture(spark, topic, log_path, scratch_path(spark)).awaitTermination()
    return read_table(spark, log_path, MESSAGE_SCHEMA)


def write_topic_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward the risk topic to a new topic and return the forwarded payloads."""
    source = recorded_topic(data_dir, "risk_messages")
    target = FolderTopic(scratch_path(spark))
    start_forwarding(spark, source, target, scratch_path(spark)).awaitTermination()
    return target.read(spark).select("payload")


def append_alerts_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append alerts from both topics to one table concurrently and return its contents."""
    alerts_path = scratch_path(spark)
    risk_topic = recorded_topic(data_dir, "risk_messages")
    summary_topic = recorded_topic(data_dir, "summary_messages")
    queries = [
        start_alerting(
            spark, risk_topic, alerts_path, DEFAULT_TOLERANCE, scratch_path(spark)
        ),
        start_direct_alerting(
            spark, summary_topic, alerts_path, DEFAULT_TOLERANCE, scratch_path(spark)
        ),
    ]
    for query in queries:
        query.awaitTermination()
    return read_table(spark, alerts_path, ALERT_SCHEMA)
