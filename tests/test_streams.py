"""Check that streaming output is unaffected by micro-batch boundaries, restarts and crashes."""

import json
import os
import random
import time
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from gapwatch.plans.common_sql import VALID_RISKS
from gapwatch.plans.messages import (
    is_late,
    publish,
    publish_summaries,
    decode_valid_risks,
)
from gapwatch.plans.messages_sql import PUBLISHED_SUMMARIES
from gapwatch.plans.steps import encode_json_messages
from gapwatch.plans.steps_sql import PROJECT_RISK_EVENT
from gapwatch.schemas import ALERT_SCHEMA, RISK_SCHEMA, TRACK_SCHEMA
from gapwatch.settings import BATCH_SIZE
from gapwatch.sources.dataset import load, table_path
from gapwatch.sources.storage import StoragePath
from gapwatch.sources.tables import Table, read_table
from gapwatch.sources.topics import FolderTopic, KafkaTopic, open_topic
from gapwatch.streaming import (
    alerting,
    alerting_sql,
    file_ingest,
    message_tables,
    message_tables_sql,
    monitoring,
    monitoring_sql,
    track_feed,
    track_feed_sql,
)
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    timestamp_at,
    csv_line,
    make_dataframe,
    raise_on_call,
    write_dataset,
)

NUM_INCREMENTS = 3
DAY_S = 86_400


class CrashRecoveryHarness:
    """Run a streaming job on incremental input, injecting a failure on the second increment.

    Each increment's file modification time is set a month earlier than the previous one's.
    """

    def __init__(self, spark, data_dir, folder):
        self.spark = spark
        self.data_dir = data_dir
        self.folder = folder
        self.table = str(folder / "table")
        self.checkpoint = str(folder / "checkpoint")
        self._inputs = {}

    def feed(self, table_name: str, order_by: str | None = None) -> str:
        """Register an input table and return its landing directory.

        Rows are sorted by the `order_by` column if given, and arrive in random order otherwise.
        """
        rows = pq.read_table(table_path(self.data_dir, table_name))
        shuffled = rows.take(
            random.Random(table_name).sample(range(len(rows)), len(rows))
        )
        self._inputs[table_name] = shuffled.sort_by(order_by) if order_by else shuffled
        (self.folder / table_name).mkdir()
        return str(self.folder / table_name)

    def topic(self, table_name: str, order_by: str | None = None) -> FolderTopic:
        return FolderTopic(self.feed(table_name, order_by))

    def run(self, job, *args, crash_at=(Table, "_record")) -> None:
        """Write each increment and run the job, restarting it after the injected failure.

        By default, the failure occurs after a change is applied but before it is recorded.
        """
        for increment in range(NUM_INCREMENTS):
            for table_name, rows in self._inputs.items():
                rows_per_file = len(rows) // NUM_INCREMENTS + 1
                file_path = self.folder / table_name / f"{increment}.parquet"
                pq.write_table(
                    rows.slice(increment * rows_per_file, rows_per_file), file_path
                )
                os.utime(file_path, (time.time() - 30 * DAY_S * increment,) * 2)
            if increment == 1 and crash_at:
                with pytest.raises(
                    StreamingQueryException, match="Stopped"
                ), raise_on_call(*crash_at):
                    job(self.spark, *args, self.checkpoint).awaitTermination()
            job(self.spark, *args, self.checkpoint).awaitTermination()

    def assert_table_is(self, schema, expected_sql: str, without: str = "") -> None:
        actual_df = read_table(self.spark, self.table, schema).drop(without)
        assert not actual_df.isEmpty()
        assert_matches_sql(actual_df, self.data_dir, expected_sql)


@pytest.fixture
def stage(spark, awkward_dir, tmp_path):
    return CrashRecoveryHarness(spark, awkward_dir, tmp_path)


def test_scoring(spark, stage):
    risk_topic = FolderTopic(stage.table)
    stage.run(
        alerting.start_scoring,
        stage.topic("summary_messages"),
        risk_topic,
        crash_at=None,
    )
    scored_df = decode_valid_risks(risk_topic.read(spark)).select(*RISK_SCHEMA.names)
    assert_matches_sql(scored_df, stage.data_dir, alerting_sql.SCORE_RISK_STREAM)
    with pytest.raises(ValueError, match="a stream writes"):
        risk_topic.publish(risk_topic.read(spark))


@pytest.mark.parametrize(
    "crash_at", [(StoragePath, "move_to"), (StoragePath, "remove")]
)
def test_alerting_preserves_existing_rows(spark, stage, crash_at):
    make_dataframe(spark, [("old", 2.0, 2.0, 1.0)], ALERT_SCHEMA).write.parquet(
        stage.table
    )
    topic = stage.topic("risk_messages")
    stage.run(alerting.start_alerting, topic, stage.table, 1.0, crash_at=crash_at)
    expected_sql = f"{alerting_sql.STORE_ALERTS_STREAM} UNION ALL SELECT 'old', 2, 2, 1"
    stage.assert_table_is(ALERT_SCHEMA, expected_sql)


def test_processes_backlog_in_multiple_micro_batches(spark, stage):
    backlog_dir = str(stage.folder / "backlog")
    load(spark, stage.data_dir, "risk_messages").repartition(3).write.parquet(
        backlog_dir
    )
    topic = FolderTopic(backlog_dir, max_files_per_batch=1)
    query = alerting.start_alerting(spark, topic, stage.table, 1.0, stage.checkpoint)
    query.awaitTermination()
    assert len(query.recentProgress) == 3
    stage.assert_table_is(ALERT_SCHEMA, alerting_sql.STORE_ALERTS_STREAM)


def test_direct_alerting(stage):
    stage.run(
        alerting.start_direct_alerting,
        stage.topic("summary_messages"),
        stage.table,
        1.0,
    )
    stage.assert_table_is(ALERT_SCHEMA, alerting_sql.STREAM_SUMMARIES_TO_ALERTS)


def test_dead_letters(stage):
    topics = stage.topic("summary_messages"), stage.topic("risk_messages")
    stage.run(alerting.start_dead_letters, *topics, stage.table)
    stage.assert_table_is(
        alerting.DEAD_LETTER_SCHEMA, alerting_sql.REJECTED_DELIVERIES, without="reason"
    )


def test_summary_archive(stage):
    stage.run(
        message_tables.start_summary_archive,
        stage.topic("summary_messages"),
        stage.table,
    )
    expected_sql = message_tables_sql.STREAM_ARCHIVE_SUMMARIES
    stage.assert_table_is(message_tables.ARCHIVED_SUMMARY, expected_sql)
    assert (stage.folder / "table" / "arrival_day=2024-03-05").is_dir()


def test_distinct_alerts_are_idempotent_on_full_topic_replay(spark, stage):
    args = stage.topic("risk_messages"), stage.table, 1.0
    stage.run(message_tables.start_distinct_alerts, *args)
    replay_query = message_tables.start_distinct_alerts(
        spark, *args, f"{stage.checkpoint}_new"
    )
    replay_query.awaitTermination()
    stage.assert_table_is(
        message_tables.DISTINCT_ALERT, message_tables_sql.STREAM_ALERTS_ONCE
    )


def test_current_risk(stage):
    stage.run(
        message_tables.start_current_risk,
        stage.topic("risk_messages"),
        stage.table,
        1.0,
    )
    stage.assert_table_is(
        message_tables.CURRENT_RISK, message_tables_sql.STREAM_LATEST_RISK
    )


@pytest.mark.parametrize(
    "crash_at", [(Table, "_record", 2), (StoragePath, "remove", 2)]
)
def test_hourly_risk_routes_late_messages_to_separate_table(spark, stage, crash_at):
    topic = stage.topic("risk_messages", "arrived_at")
    late_path = f"{stage.table}_late"
    stage.run(
        monitoring.start_hourly_risk,
        topic,
        stage.table,
        late_path,
        1.0,
        crash_at=crash_at,
    )
    stage.assert_table_is(monitoring.HOURLY_RISK, monitoring_sql.STREAM_HOURLY_RISK)
    late_messages_sql = f"""
        SELECT DISTINCT * FROM {VALID_RISKS} WHERE isfinite(risk)
        AND (sent_at IS NULL OR epoch_us(arrived_at) - epoch_us(sent_at) > 600e6)"""
    assert_matches_sql(read_table(spark, late_path), stage.data_dir, late_messages_sql)


def test_alert_sessions(stage):
    topic = stage.topic("risk_messages", "arrived_at")
    stage.run(monitoring.start_alert_sessions, topic, stage.table, 1.0)
    stage.assert_table_is(monitoring.SESSION, monitoring_sql.STREAM_ALERT_SESSIONS)


@pytest.fixture
def week(spark, tmp_path):
    """Return a harness with a week of bursty, on-time messages, including some redeliveries."""
    rng, rows = random.Random(7), []
    for n in range(150):
        sent_s = rng.randrange(7) * DAY_S + rng.randrange(12) * 300
        payload = {"id": n % 2, "risk": n / 50, "average_velocity": 20, "min_ttc": 5}
        rows.append(
            (n, timestamp_at(sent_s), timestamp_at(sent_s + 1), json.dumps(payload))
        )
    data_dir = write_dataset(
        tmp_path / "week", risk_messages=rows + rng.choices(rows, k=40)
    )
    return CrashRecoveryHarness(spark, data_dir, tmp_path)


def test_hourly_risk_handles_out_of_order_messages(week):
    late_path = f"{week.table}_late"
    week.run(
        monitoring.start_hourly_risk,
        week.topic("risk_messages"),
        week.table,
        late_path,
        1.0,
    )
    week.assert_table_is(monitoring.HOURLY_RISK, monitoring_sql.STREAM_HOURLY_RISK)


def test_alert_sessions_handle_out_of_order_messages(week):
    week.run(
        monitoring.start_alert_sessions, week.topic("risk_messages"), week.table, 1.0
    )
    week.assert_table_is(monitoring.SESSION, monitoring_sql.STREAM_ALERT_SESSIONS)


@pytest.mark.parametrize("order", ["arrived_at", None])
def test_scoring_lag(stage, order):
    topics = stage.topic("summary_messages", order), stage.topic("risk_messages", order)
    stage.run(monitoring.start_scoring_lag, *topics, stage.table)
    expected_sql = monitoring_sql.STREAM_SCORING_LAG
    stage.assert_table_is(monitoring.SCORING_LAG, expected_sql, without="arrived_at")


def test_live_risk(stage):
    stage.run(track_feed.start_live_risk, stage.feed("tracks"), stage.table)
    stage.assert_table_is(track_feed.LIVE_RISK, track_feed_sql.STREAM_VEHICLE_RISK)


def test_warnings(stage):
    stage.run(track_feed.start_warnings, stage.feed("tracks"), stage.table)
    stage.assert_table_is(track_feed.WARNING, track_feed_sql.STREAM_LOW_TTC_WARNINGS)


def test_traffic_board(stage):
    recordings_path = table_path(stage.data_dir, "recordings")
    stage.run(
        track_feed.start_traffic_board,
        stage.feed("tracks"),
        recordings_path,
        stage.table,
    )
    stage.assert_table_is(track_feed.LANE_SPEED, track_feed_sql.STREAM_SITE_SPEEDS)


def test_file_ingest_is_exactly_once_after_crash_between_table_writes(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    paths = [
        str(tmp_path / name) for name in ("landing", "tracks", "ledger", "checkpoint")
    ]
    file_ingest.start_file_ingest(spark, *paths).awaitTermination()
    lines = ["frame,id", csv_line(), "", csv_line(), csv_line(id=8)]
    (landing_dir / "a+b 1.csv").write_text("\n".join(lines))
    with pytest.raises(StreamingQueryException), raise_on_call(Table, "append", call=2):
        file_ingest.start_file_ingest(spark, *paths).awaitTermination()
    (landing_dir / "later.csv").write_text("frame,id\n")
    os.utime(landing_dir / "later.csv", (1_000_000_000, 1_000_000_000))
    file_ingest.start_file_ingest(spark, *paths).awaitTermination()
    expected_ledger = [("a+b 1.csv", 5, 3, 2, 2), ("later.csv", 1, 0, 1, 0)]
    assert_same_rows(read_table(spark, paths[2]), expected_ledger)
    assert_same_rows(
        read_table(spark, paths[1], TRACK_SCHEMA).select("id"), [(7,), (7,), (8,)]
    )


def test_running_streams_process_newly_published_messages(spark, awkward_dir, tmp_path):
    summary_topic = FolderTopic(f"{tmp_path}/summaries")
    risk_topic = FolderTopic(f"{tmp_path}/risks")
    alerts_path = f"{tmp_path}/alerts"
    trigger_interval = "100 milliseconds"
    queries = [
        alerting.start_scoring(
            spark, summary_topic, risk_topic, f"{tmp_path}/scoring", trigger_interval
        ),
        alerting.start_alerting(
            spark,
            risk_topic,
            alerts_path,
            1.0,
            f"{tmp_path}/alerting",
            trigger_interval,
        ),
    ]
    alert_counts = []
    try:
        for _ in range(2):
            publish(spark, table_path(awkward_dir, "stored_summaries"), summary_topic)
            for query in queries:
                query.processAllAvailable()
            alert_counts.append(read_table(spark, alerts_path, ALERT_SCHEMA).count())
    finally:
        for query in queries:
            query.stop()
    assert alert_counts[1] == 2 * alert_counts[0] > 0


def test_published_messages_match_stored_summaries(spark, awkward_dir):
    published_df = publish_summaries(spark, awkward_dir).drop("payload")
    assert_matches_sql(published_df, awkward_dir, PUBLISHED_SUMMARIES)


def test_risk_messages_round_trip_through_json(spark, awkward_dir):
    decoded_df = decode_valid_risks(encode_json_messages(spark, awkward_dir))
    assert_matches_sql(decoded_df, awkward_dir, PROJECT_RISK_EVENT)


def test_quarantines_all_invalid_sample_messages(spark, data_dir):
    quarantined_df = alerting.quarantine_messages(spark, data_dir).filter(
        "reason <> ''"
    )
    assert_matches_sql(
        quarantined_df.drop("reason"), data_dir, alerting_sql.REJECTED_DELIVERIES
    )


def test_converts_kafka_records_and_flags_late_messages(spark):
    headers = [
        ("other", b"x"),
        ("sent_at", str(int(timestamp_at(0).timestamp()) * 10**6).encode()),
    ]
    records_df = spark.createDataFrame(
        [
            (0, 5, timestamp_at(600), b"{}", headers),
            (1, 5, timestamp_at(601), None, headers),
            (1, 6, timestamp_at(9), b"", None),
        ],
        "partition int, offset long, timestamp timestamp, value binary,"
        " headers array<struct<key: string, value: binary>>",
    )
    assert_same_rows(
        KafkaTopic.as_messages(records_df).withColumn("late", is_late()),
        [
            (5, timestamp_at(0), timestamp_at(600), "{}", False),
            (2**48 + 5, timestamp_at(0), timestamp_at(601), None, True),
            (2**48 + 6, timestamp_at(9), timestamp_at(9), "", False),
        ],
    )


def test_published_kafka_records_include_sent_at_header(spark):
    records_df = KafkaTopic.as_records(spark.sql("SELECT '{}' AS payload")).selectExpr(
        "*", "0 AS partition", "0L AS offset", "now() + INTERVAL 1 HOUR AS timestamp"
    )
    assert_same_rows(
        KafkaTopic.as_messages(records_df).select("payload", is_late()), [("{}", True)]
    )


def test_kafka_options_are_passed_to_reader_and_writers(spark):
    # The broker address is a placeholder and is never contacted.
    topic = open_topic("kafka://mq.invalid:9092/risk?kafka.security.protocol=SSL")
    mock_spark = mock.Mock(conf={BATCH_SIZE: "500"})
    mock_df = mock.Mock()
    topic.read_stream(mock_spark)
    topic.publish(mock_df)
    topic.stream_writer(mock_df)
    io_mocks = (
        mock_spark.readStream,
        mock_df.select().write,
        mock_df.select().writeStream,
    )
    reader_options, *writer_options = (
        io_mock.format().options.call_args.kwargs for io_mock in io_mocks
    )
    connection_options = {
        "kafka.bootstrap.servers": "mq.invalid:9092",
        "kafka.security.protocol": "SSL",
    }
    assert writer_options == [connection_options | {"topic": "risk"}] * 2
    expected_reader_options = {
        "subscribe": "risk",
        "maxOffsetsPerTrigger": "500",
        "includeHeaders": "true",
    }
    assert (
        reader_options.items() >= (connection_options | expected_reader_options).items()
    )
