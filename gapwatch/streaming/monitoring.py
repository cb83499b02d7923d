"""Streaming topic monitors: hourly risk metrics, alert sessions and scoring lag.

Lateness is determined by a message's own send and arrival timestamps rather than a watermark, so
clock skew and out-of-order delivery cannot cause other messages to be dropped. Open windows, open
sessions and unmatched summaries are stored in the result tables, so they are immediately visible
and survive restarts.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    sequence,
    struct,
    timestamp_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from gapwatch.functions.clock import (
    SECONDS_PER_HOUR,
    truncate_to_hour,
    epoch_period_index,
    seconds_between,
)
from gapwatch.functions.numeric import is_finite, weighted_mean
from gapwatch.functions.risk import DEFAULT_TOLERANCE, is_alert, is_scorable
from gapwatch.operators.joins import lookup_join
from gapwatch.operators.running import RunningAggregate, with_running_aggregates
from gapwatch.plans.messages import decode_summary_messages, is_late, decode_valid_risks
from gapwatch.schemas import DOUBLE, LONG, RISK_SCHEMA, TIMESTAMP, schema, column_types
from gapwatch.sources.replay import replay_topics
from gapwatch.sources.scratch import materialise, scratch_path
from gapwatch.sources.tables import (
    MergeTable,
    Table,
    day_bucket,
    hour_bucket,
    id_bucket,
    read_table,
)
from gapwatch.sources.topics import Topic
from gapwatch.streaming.redeliveries import with_deduplication
from gapwatch.streaming.runner import start_foreach_batch

MAX_PAUSE_S = 600
MAX_SCORING_LAG_S = 600

HOURLY_RISK = schema(
    window_start=TIMESTAMP,
    messages=LONG,
    alerts=LONG,
    mean_risk=DOUBLE,
    max_risk=DOUBLE,
)
LATE_MESSAGE = schema(
    message_id=LONG,
    sent_at=TIMESTAMP,
    arrived_at=TIMESTAMP,
    **column_types(RISK_SCHEMA),
)
SESSION = schema(
    id=LONG,
    first_sent_at=TIMESTAMP,
    last_sent_at=TIMESTAMP,
    alerts=LONG,
    max_risk=DOUBLE,
)
ARRIVAL = schema(message_id=LONG, id=LONG, arrived_at=TIMESTAMP)
SCORING_LAG = schema(**column_types(ARRIVAL), risk_message_id=LONG, lag_s=DOUBLE)


def _merge_hourly_risk(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    return (
        stored.unionByName(arrived)
        .groupBy("window_start")
        .agg(
            F.sum("messages").alias("messages"),
            F.sum("alerts").alias("alerts"),
            weighted_mean("mean_risk", "messages").alias("mean_risk"),
            F.max("max_risk").alias("max_risk"),
        )
    )


def start_hourly_risk(
    spark: SparkSession,
    risk_topic: Topic,
    hours_name: str,
    late_name: str,
    tolerance: float,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Aggregate finite risks by UTC hour of ``sent_at``, routing late messages to a separate table."""
    hourly_table = MergeTable(
        spark, hours_name, HOURLY_RISK, day_bucket("window_start")
    )
    late_table = Table(spark, late_name, LATE_MESSAGE)
    hourly_table.create()
    late_table.create()

    def process_batch(batch: DataFrame, change_id: str) -> None:
        late_table.append(batch.filter(is_late()), change_id)
        on_time = batch.filter(~is_late()).select(
            truncate_to_hour("sent_at").alias("window_start"),
            lit(1).alias("messages"),
            is_alert(tolerance).cast("long").alias("alerts"),
            col("risk").alias("mean_risk"),
            col("risk").alias("max_risk"),
        )
        hourly_table.merge(on_time, _merge_hourly_risk, change_id)

    risks = decode_valid_risks(risk_topic.read_stream(spark)).filter(is_finite("risk"))
    return start_foreach_batch(
        risks,
        with_deduplication(spark, hourly_table, process_batch),
        checkpoint,
        interval,
    )


def _aggregate_sessions(sessions: DataFrame, group_key: Column) -> DataFrame:
    return (
        sessions.withColumn("group", group_key)
        .groupBy("id", "group")
        .agg(
            F.min("first_sent_at").alias("first_sent_at"),
            F.max("last_sent_at").alias("last_sent_at"),
            F.sum("alerts").alias("alerts"),
            F.max("max_risk").alias("max_risk"),
        )
        .drop("group")
    )


def _merge_sessions(stored: DataFrame, alerts: DataFrame) -> DataFrame:
    """Merge new alerts with the stored sessions that they extend or connect.

    Alerts in the same ``MAX_PAUSE_S`` time bucket always share a session, so they are pre-aggregated
    before the shuffle. Sessions beyond the session gap pass through unchanged. This bounds each id's
    window partition to two rows per bucket spanned by the new alerts, regardless of skew or history.
    """
    bucketed_alerts = _aggregate_sessions(
        alerts, epoch_period_index("first_sent_at", MAX_PAUSE_S)
    )
    bounds = F.min("first_sent_at").alias("earliest"), F.max("last_sent_at").alias(
        "latest"
    )
    with_bounds = lookup_join(
        stored, materialise(alerts.groupBy("id").agg(*bounds)), ["id"], "left"
    )
    gap = greatest(
        seconds_between("last_sent_at", "earliest"),
        seconds_between("latest", "first_sent_at"),
    )
    within_gap = coalesce(gap <= MAX_PAUSE_S, lit(False))
    candidates, unaffected = (
        with_bounds.filter(c).select(*SESSION.names) for c in (within_gap, ~within_gap)
    )
    id_window = Window.partitionBy("id").orderBy("first_sent_at")
    previous_end = F.max("last_sent_at").over(
        id_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    intervals = candidates.unionByName(bucketed_alerts).withColumn(
        "after_pause", seconds_between(previous_end, "first_sent_at") > MAX_PAUSE_S
    )
    return _aggregate_sessions(
        intervals, count_if("after_pause").over(id_window)
    ).unionByName(unaffected)


def start_alert_sessions(
    spark: SparkSession,
    risk_topic: Topic,
    sessions_name: str,
    tolerance: float,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Sessionise each vehicle's on-time alerts; a gap of over ten minutes ends a session."""
    table = MergeTable(spark, sessions_name, SESSION, id_bucket())
    table.create()

    def process_batch(batch: DataFrame, change_id: str) -> None:
        new_sessions = batch.select("id", "sent_at", "sent_at", lit(1), "risk").toDF(
            *SESSION.names
        )
        table.merge(new_sessions, _merge_sessions, change_id)

    alerts = decode_valid_risks(risk_topic.read_stream(spark)).filter(
        is_alert(tolerance) & ~is_late()
    )
    return start_foreach_batch(
        alerts, with_deduplication(spark, table, process_batch), checkpoint, interval
    )


def match_summaries_to_risks(summaries: DataFrame, risks: DataFrame) -> DataFrame:
    """Match each summary to the first risk message for its id in the ten minutes from its arrival.

    This forward as-of join unions both inputs and scans each id in descending time order, which
    avoids a many-to-many join on hot keys.
    """
    risk_message = struct("arrived_at", "message_id")
    events = risks.withColumn("answer", risk_message).unionByName(
        summaries, allowMissingColumns=True
    )
    events = events.withColumn("is_summary", col("answer").isNull()).distinct()
    sort_order = [desc("arrived_at"), col("is_summary"), col("message_id")]
    lag = seconds_between("arrived_at", "next.arrived_at")
    within_max_lag = lag <= MAX_SCORING_LAG_S
    return (
        with_running_aggregates(
            events, ["id"], RunningAggregate("next", "min", col("answer"), sort_order)
        )
        .filter("is_summary")
        .select(
            *ARRIVAL.names,
            when(within_max_lag, col("next.message_id")).alias("risk_message_id"),
            when(within_max_lag, lag).alias("lag_s"),
        )
    )


def _get_hours_in_range(
    arrivals: DataFrame, start_offset: int, end_offset: int
) -> DataFrame:
    """Return the distinct hour starts within an inclusive range of hour offsets from each arrival."""
    hour = hour_bucket("arrived_at")
    hours = arrivals.select(
        explode(sequence(hour + start_offset, hour + end_offset)).alias("hour")
    )
    hour_start = timestamp_seconds(col("hour") * SECONDS_PER_HOUR)
    return hours.distinct().select(hour_start.alias("arrived_at"))


def start_scoring_lag(
    spark: SparkSession,
    summary_topic: Topic,
    risk_topic: Topic,
    lags_name: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Record the lag between each scorable summary and its risk message, or null if unmatched.

    Risk arrivals are logged in the checkpoint directory, so either topic may run ahead of the other.
    """
    lag_table = MergeTable(spark, lags_name, SCORING_LAG, hour_bucket("arrived_at"))
    risk_log = MergeTable(
        spark, f"{checkpoint}/risk_arrivals", ARRIVAL, hour_bucket("arrived_at")
    )
    lag_table.create()

    def process_batch(batch: DataFrame, change_id: str) -> None:
        risk_log.append(batch.filter(~col("is_summary")), change_id)
        # A risk message may match a summary from the previous hour, so recompute that hour too.
        affected_hours = materialise(_get_hours_in_range(batch, -1, 0))

        def recompute_lags(stored: DataFrame, _: DataFrame) -> DataFrame:
            new_summaries = batch.filter("is_summary").select(*ARRIVAL.names)
            risks = risk_log.read_near(_get_hours_in_range(affected_hours, 0, 1))
            return match_summaries_to_risks(
                stored.select(*ARRIVAL.names).union(new_summaries), risks
            )

        lag_table.merge(affected_hours, recompute_lags, change_id)

    scorable = decode_summary_messages(summary_topic.read_stream(spark)).filter(
        is_scorable()
    )
    arrivals = scorable.select(*ARRIVAL.names, lit(True).alias("is_summary")).union(
        decode_valid_risks(risk_topic.read_stream(spark)).select(
            *ARRIVAL.names, lit(False)
        )
    )
    return start_foreach_batch(arrivals, process_batch, checkpoint, interval)


def stream_hourly_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly volume, alert counts and risk metrics for the risk topic, excluding late messages."""
    hourly_path = scratch_path(spark)
    late_path = scratch_path(spark)
    job_args = hourly_path, late_path, DEFAULT_TOLERANCE
    replay_topics(spark, data_dir, ["risk_messages"], start_hourly_risk, *job_args)
    return read_table(spark, hourly_path, HOURLY_RISK)


def stream_alert_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the risk topic and return each vehicle's alert sessions."""
    sessions_path = scratch_path(spark)
    job_args = sessions_path, DEFAULT_TOLERANCE
    replay_topics(spark, data_dir, ["risk_messages"], start_alert_sessions, *job_args)
    return read_table(spark, sessions_path, SESSION)


def stream_scoring_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay both topics and return each scorable summary's scoring lag, or null if unmatched."""
    lags_path = scratch_path(spark)
    replay_topics(
        spark,
        data_dir,
        ["summary_messages", "risk_messages"],
        start_scoring_lag,
        lags_path,
    )
    return read_table(spark, lags_path, SCORING_LAG).drop("arrived_at")
