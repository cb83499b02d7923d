"""Process a backlog in bounded micro-batches, with metrics on the outcome of every message."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count_if, lit
from pyspark.sql.streaming import StreamingQuery

from gapwatch.functions.json_messages import decode_messages, encode_messages
from gapwatch.functions.risk import DEFAULT_TOLERANCE, is_alert, is_scorable
from gapwatch.plans.messages import risk_rejection_reason, summary_rejection_reason
from gapwatch.plans.scoring import select_alerts, score
from gapwatch.schemas import (
    ALERT_SCHEMA,
    LONG,
    RISK_SCHEMA,
    STRING,
    SUMMARY_SCHEMA,
    schema,
)
from gapwatch.sources.dataset import load
from gapwatch.sources.scratch import scratch_path
from gapwatch.sources.tables import Table
from gapwatch.sources.topics import FolderTopic, Topic
from gapwatch.streaming.runner import start, start_append_stream

_OUTCOMES = ["consumed", "emitted", "rejected", "filtered"]
JOB_METRICS = schema(
    job=STRING, **dict.fromkeys([*_OUTCOMES, "batches", "largest_batch"], LONG)
)
_MIN_BATCHES = 3
_MAX_MESSAGES_PER_FILE = 1_000_000


def _filter_valid_messages(
    decoded: DataFrame, rejection_reason: Column, should_emit: Column
) -> DataFrame:
    """Return messages with no rejection reason, observing per-batch counts of every outcome."""
    is_valid = rejection_reason.isNull()
    counts = map(
        count_if,
        [lit(True), is_valid & should_emit, ~is_valid, is_valid & ~should_emit],
    )
    metrics = (count.alias(name) for count, name in zip(counts, _OUTCOMES))
    return decoded.observe("fates", *metrics).filter(is_valid)


def _collect_job_metrics(job_name: str, query: StreamingQuery) -> tuple:
    """Wait for a query to terminate and aggregate its per-batch metrics.

    Progress is polled because Spark retains only the most recent updates.
    """
    batch_metrics, terminated = {}, False
    while not terminated:
        terminated = query.awaitTermination(1)
        updates = (update for update in query.recentProgress if update.numInputRows)
        batch_metrics |= {
            update.batchId: update.observedMetrics["fates"] for update in updates
        }
    totals = [
        sum(counts[outcome] for counts in batch_metrics.values())
        for outcome in _OUTCOMES
    ]
    max_batch_size = max(
        (counts["consumed"] for counts in batch_metrics.values()), default=0
    )
    return job_name, *totals, len(batch_metrics), max_batch_size


def drain(
    spark: SparkSession,
    summary_topic: Topic,
    risk_topic: Topic,
    alerts_name: str,
    tolerance: float,
    checkpoint: str,
) -> DataFrame:
    """Score and alert until both topics are drained, and return per-job metrics for this run.

    Connection options and batch sizes are configured on the topics. Restarting from the same
    checkpoint resumes without losing or duplicating messages.
    """
    summaries = decode_messages(summary_topic.read_stream(spark), SUMMARY_SCHEMA)
    payloads = encode_messages(
        score(
            _filter_valid_messages(summaries, summary_rejection_reason(), is_scorable())
        ),
        RISK_SCHEMA,
    )
    scoring_query = start(
        risk_topic.stream_writer(payloads), f"{checkpoint}/scoring", None
    )
    scoring_metrics = _collect_job_metrics("score", scoring_query)
    risks = decode_messages(risk_topic.read_stream(spark), RISK_SCHEMA)
    alerts = select_alerts(
        _filter_valid_messages(risks, risk_rejection_reason(), is_alert(tolerance)),
        tolerance,
    )
    table = Table(spark, alerts_name, ALERT_SCHEMA)
    alerting_metrics = _collect_job_metrics(
        "alert", start_append_stream(alerts, table, f"{checkpoint}/alerting", None)
    )
    return spark.createDataFrame([scoring_metrics, alerting_metrics], JOB_METRICS)


def drain_topic_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain the summary topic's backlog, at most a third per batch, and return per-job metrics."""
    backlog = load(spark, data_dir, "summary_messages")
    work_dir = scratch_path(spark)
    rows_per_batch = max(math.ceil(backlog.count() / _MIN_BATCHES), 1)
    rows_per_file = min(rows_per_batch, _MAX_MESSAGES_PER_FILE)
    options = {"maxRecordsPerFile": str(rows_per_file)}
    summary_topic, risk_topic = (
        FolderTopic(
            f"{work_dir}/{name}", rows_per_batch // rows_per_file, options=options
        )
        for name in ("summaries", "risks")
    )
    backlog.write.options(**options).parquet(summary_topic.path)
    return drain(
        spark,
        summary_topic,
        risk_topic,
        f"{work_dir}/alerts",
        DEFAULT_TOLERANCE,
        f"{work_dir}/progress",
    )
