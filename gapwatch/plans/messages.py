"""Publish to the summary topic and validate messages on the summary and risk topics."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from gapwatch.functions.clock import seconds_between, utc_date
from gapwatch.functions.json_messages import (
    decode_messages,
    decode_error_reason,
    encode_messages,
)
from gapwatch.functions.numeric import all_of
from gapwatch.functions.risk import has_no_ttc
from gapwatch.operators.quantiles import group_quantiles
from gapwatch.schemas import RISK_SCHEMA, SUMMARY_SCHEMA
from gapwatch.sources.dataset import load, table_path
from gapwatch.sources.scratch import materialise, scratch_path
from gapwatch.sources.tables import read_table
from gapwatch.sources.topics import FolderTopic, Topic

MAX_DELAY_S = 600
DELAY_QUANTILES = {"median_delay_s": 0.5, "p99_delay_s": 0.99}


def publish(spark: SparkSession, summary_name: str, summary_topic: Topic) -> None:
    """Publish the summary table to the topic. Every run sends all rows."""
    summary_topic.publish(
        encode_messages(read_table(spark, summary_name, SUMMARY_SCHEMA), SUMMARY_SCHEMA)
    )


def decode_summary_messages(messages: DataFrame) -> DataFrame:
    """Decode summary messages and keep those with a vehicle id. Other fields may be null."""
    return decode_messages(messages, SUMMARY_SCHEMA).filter(col("id").isNotNull())


def decode_valid_risks(messages: DataFrame) -> DataFrame:
    """Decode risk messages and keep those in which all four fields are non-null."""
    is_complete = all_of(col(name).isNotNull() for name in RISK_SCHEMA.names)
    return (
        decode_messages(messages, RISK_SCHEMA)
        .filter(is_complete)
        .drop("payload", "is_object")
    )


def summary_rejection_reason() -> Column:
    """Return the reason scoring rejects a decoded summary message, or null if it is valid."""
    has_inconsistent_ttc = (col("min_ttc") == 0) & ~has_no_ttc()
    decode_error = decode_error_reason(["id", "average_velocity", "min_ttc"])
    return decode_error.when(has_inconsistent_ttc, "min_ttc is 0 but max_ttc is not")


def risk_rejection_reason() -> Column:
    """Return the reason alerting rejects a decoded risk message, or null if it is valid."""
    return decode_error_reason(RISK_SCHEMA.names)


def find_rejected_messages(
    summary_messages: DataFrame, risk_messages: DataFrame
) -> DataFrame:
    """Return the messages rejected by scoring or alerting, with their topic and rejection reason.

    Valid messages that are only filtered out for having no TTC or a low risk are not included.
    """
    summaries = decode_messages(summary_messages, SUMMARY_SCHEMA).select(
        lit("summary").alias("topic"),
        "message_id",
        "payload",
        summary_rejection_reason().alias("reason"),
    )
    risks = decode_messages(risk_messages, RISK_SCHEMA).select(
        lit("risk"), "message_id", "payload", risk_rejection_reason()
    )
    return summaries.union(risks).filter(col("reason").isNotNull())


def is_late() -> Column:
    """Check whether a message has no ``sent_at`` or arrived more than ten minutes after it."""
    return col("sent_at").isNull() | (
        seconds_between("sent_at", "arrived_at") > MAX_DELAY_S
    )


def compute_delivery_metrics(messages: DataFrame) -> DataFrame:
    """Compute volume, redeliveries, late counts and exact delays per ``topic`` and arrival day."""
    group_key = ["topic", "arrival_day"]
    deduplicated = materialise(
        messages.groupBy("topic", "message_id", "sent_at", "arrived_at")
        .count()
        .select(
            "topic",
            utc_date("arrived_at").alias("arrival_day"),
            (col("count") - 1).alias("redeliveries"),
            is_late().alias("is_late"),
            seconds_between("sent_at", "arrived_at").alias("delay"),
        )
    )
    volumes = deduplicated.groupBy(*group_key).agg(
        count("*").alias("messages"),
        F.sum("redeliveries").alias("redeliveries"),
        count_if("is_late").alias("late"),
    )
    delays = group_quantiles(
        deduplicated.dropna(subset="delay"), group_key, "delay", DELAY_QUANTILES
    )
    return volumes.join(delays.drop("size"), group_key, "left")


def publish_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored summaries to a new topic and return the decoded messages."""
    topic = FolderTopic(scratch_path(spark))
    publish(spark, table_path(data_dir, "stored_summaries"), topic)
    return decode_messages(topic.read(spark), SUMMARY_SCHEMA).select(
        *SUMMARY_SCHEMA.names, "payload"
    )


def topic_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily delivery reliability and latency for each topic."""
    summaries, risks = (
        load(spark, data_dir, f"{topic}_messages").withColumn("topic", lit(topic))
        for topic in ("summary", "risk")
    )
    return compute_delivery_metrics(summaries.union(risks))
