"""Tables updated incrementally from the message topics.

Duplicates can arrive arbitrarily far apart, so watermark-based deduplication is not enough. The
target table serves as the state instead: each batch is reduced to one row per key and compared
with only the affected partitions.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, struct
from pyspark.sql.streaming import StreamingQuery

from gapwatch.functions.clock import utc_date
from gapwatch.functions.risk import DEFAULT_TOLERANCE, is_alert
from gapwatch.plans.messages import decode_summary_messages, decode_valid_risks
from gapwatch.plans.scoring import select_alerts
from gapwatch.schemas import (
    ALERT_SCHEMA,
    BOOLEAN,
    DATE,
    DOUBLE,
    LONG,
    SUMMARY_SCHEMA,
    TIMESTAMP,
    schema,
    column_types,
)
from gapwatch.sources.replay import recorded_topic
from gapwatch.sources.scratch import scratch_path
from gapwatch.sources.tables import MergeTable, Table, id_bucket, read_table
from gapwatch.sources.topics import Topic
from gapwatch.streaming.redeliveries import with_deduplication
from gapwatch.streaming.runner import start_foreach_batch

ARCHIVED_SUMMARY = schema(
    message_id=LONG, arrival_day=DATE, **column_types(SUMMARY_SCHEMA)
)
DISTINCT_ALERT = schema(**column_types(ALERT_SCHEMA), first_arrived_at=TIMESTAMP)
CURRENT_RISK = schema(
    id=LONG,
    message_id=LONG,
    reported_at=TIMESTAMP,
    risk=DOUBLE,
    average_velocity=DOUBLE,
    min_ttc=DOUBLE,
    alerted=BOOLEAN,
)


def start_summary_archive(
    spark: SparkSession,
    summary_topic: Topic,
    archive_name: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append decoded, deduplicated summary messages to a table partitioned by arrival day."""
    table = Table(spark, archive_name, ARCHIVED_SUMMARY, ["arrival_day"])
    table.create()
    summaries = (
        decode_summary_messages(summary_topic.read_stream(spark))
        .withColumn("arrival_day", utc_date("arrived_at"))
        .select(*ARCHIVED_SUMMARY.names, "arrived_at")
    )
    append_deduplicated = with_deduplication(spark, table, table.append)
    return start_foreach_batch(summaries, append_deduplicated, checkpoint, interval)


def _deduplicate_alerts(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    grouped = stored.unionByName(arrived).groupBy(*ALERT_SCHEMA.names)
    return grouped.agg(F.min("first_arrived_at").alias("first_arrived_at"))


def start_distinct_alerts(
    spark: SparkSession,
    risk_topic: Topic,
    alerts_name: str,
    tolerance: float,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain a table of deduplicated alerts, each with its earliest arrival time."""
    table = MergeTable(spark, alerts_name, DISTINCT_ALERT, id_bucket())
    table.create()

    def merge_batch(batch: DataFrame, change_id: str) -> None:
        table.merge(batch, _deduplicate_alerts, change_id)

    alerts = select_alerts(
        decode_valid_risks(risk_topic.read_stream(spark)), tolerance, "arrived_at"
    )
    return start_foreach_batch(
        alerts.toDF(*DISTINCT_ALERT.names), merge_batch, checkpoint, interval
    )


def _merge_latest_risks(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    record = struct(
        "reported_at", "message_id", "risk", "average_velocity", "min_ttc", "alerted"
    )
    grouped = stored.unionByName(arrived).groupBy("id")
    return grouped.agg(F.max(record).alias("latest")).select("id", "latest.*")


def start_current_risk(
    spark: SparkSession,
    risk_topic: Topic,
    risks_name: str,
    tolerance: float,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert each vehicle's latest risk by send time. Late messages never overwrite newer ones."""
    table = MergeTable(spark, risks_name, CURRENT_RISK, id_bucket())
    table.create()

    def merge_batch(batch: DataFrame, change_id: str) -> None:
        table.merge(batch, _merge_latest_risks, change_id)

    risks = (
        decode_valid_risks(risk_topic.read_stream(spark))
        .withColumn("reported_at", coalesce("sent_at", "arrived_at"))
        .withColumn("alerted", is_alert(tolerance))
        .select(*CURRENT_RISK.names)
    )
    return start_foreach_batch(risks, merge_batch, checkpoint, interval)


def stream_archive_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the summary topic by arrival day, and return the decoded, deduplicated messages."""
    topic = recorded_topic(data_dir, "summary_messages")
    archive_path = scratch_path(spark)
    start_summary_archive(
        spark, topic, archive_path, scratch_path(spark)
    ).awaitTermination()
    return read_table(spark, archive_path, ARCHIVED_SUMMARY)


def stream_alerts_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the risk topic's alerts, deduplicated across redeliveries and resends."""
    topic = recorded_topic(data_dir, "risk_messages")
    alerts_path = scratch_path(spark)
    query = start_distinct_alerts(
        spark, topic, alerts_path, DEFAULT_TOLERANCE, scratch_path(spark)
    )
    query.awaitTermination()
    return read_table(spark, alerts_path, DISTINCT_ALERT)


def stream_latest_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each vehicle's latest risk from the risk topic, and return the resulting table."""
    topic = recorded_topic(data_dir, "risk_messages")
    risks_path = scratch_path(spark)
    query = start_current_risk(
        spark, topic, risks_path, DEFAULT_TOLERANCE, scratch_path(spark)
    )
    query.awaitTermination()
    return read_table(spark, risks_path, CURRENT_RISK)
