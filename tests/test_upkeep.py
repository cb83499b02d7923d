"""Tests for trip IDs, retention, drift and backlogs: hand-computed cases and failure recovery."""

import json
import math

import pytest
from pyspark.errors import StreamingQueryException

from gapwatch.plans import drift, maintenance, retention, trips
from gapwatch.schemas import ALERT_SCHEMA, MESSAGE_SCHEMA
from gapwatch.sources.tables import Table, read_table
from gapwatch.sources.topics import FolderTopic
from gapwatch.streaming import alerting_sql, backlog
from tests.helpers import (
    Stopped,
    assert_same_rows,
    timestamp_at,
    make_dataframe,
    run_sql,
    raise_on_call,
    track_row,
)

DAY_S = 86_400


def test_trip_splits_after_six_missing_frames_but_not_five(spark, tmp_path):
    rows = [track_row(id=9, frame=frame) for frame in (4090, 4096, 4103)]
    rows += [
        track_row(id=8, frame=frame, preceding_id=9) for frame in (4093, 4097, 4103)
    ]
    rows.append(track_row(recording_id=0, id=9, frame=5000, following_id=9))
    tracks_table, index_table = trips.store_trips(
        make_dataframe(spark, rows), f"{tmp_path}/a", f"{tmp_path}/b"
    )
    assert_same_rows(
        index_table.read().drop("recording_id"),
        [
            (1, 9, 5000, 5000),
            (2, 9, 4090, 4096),
            (3, 8, 4093, 4103),
            (4, 9, 4103, 4103),
        ],
    )
    assert_same_rows(
        tracks_table.read()
        .filter("id IN (1, 3)")
        .select("frame", "preceding_id", "following_id"),
        [(5000, 0, 1), (4093, 2, 0), (4097, 0, 0), (4103, 4, 0)],
    )


@pytest.mark.parametrize(
    "call", [1, 2], ids=["saving the history", "dropping the rows"]
)
def test_retention_is_idempotent_after_failure_and_clears_expired_partitions(
    spark, tmp_path, call
):
    alerted_row = track_row(id=1, ttc=5.0)
    cutoff_row = track_row(recording_id=2, loaded_at=timestamp_at(1))
    retained_rows = [alerted_row, alerted_row, cutoff_row, track_row(recording_id=2)]
    expired_rows = [track_row(id=2, ttc=25.0), track_row(recording_id=5000)]
    table_paths = f"{tmp_path}/tracks", f"{tmp_path}/history"
    tracks_table = maintenance.store_tracks(
        make_dataframe(spark, retained_rows + expired_rows), table_paths[0]
    )
    with pytest.raises(Stopped), raise_on_call(Table, "_apply", call):
        retention.expire(spark, *table_paths, timestamp_at(1), 1.0)
    for _ in range(2):
        retention.expire(spark, *table_paths, timestamp_at(1), 1.0)
        assert_same_rows(tracks_table.read(), make_dataframe(spark, retained_rows))
        history = read_table(spark, table_paths[1]).select("recording_id", "id", "risk")
        assert_same_rows(history, [(1, 1, 5.0), (1, 2, 1.0), (5000, 7, None)])


def test_drift_compares_only_with_previous_calendar_day(spark):
    risks_by_day = {
        0: [0.0] * 6,
        1: [-0.0] * 3 + [1.0] * 3,
        2: [2.0] * 6 + [math.inf],
        4: [2.0],
    }
    base_payload = {"id": 1, "average_velocity": 1, "min_ttc": 1}
    rows = [
        (
            10 * day + i,
            None,
            timestamp_at(day * DAY_S),
            json.dumps(base_payload | {"risk": risk}),
        )
        for day, risks in risks_by_day.items()
        for i, risk in enumerate(risks)
    ]
    risk_drift = drift.compute_daily_drift(
        make_dataframe(spark, rows * 2, MESSAGE_SCHEMA)
    ).filter("measure = 'risk'")
    assert_same_rows(
        risk_drift.drop("measure", "arrival_day"),
        [(6, 0, None, None), (6, 6, 0.5, False), (6, 6, 1.0, True), (1, 0, None, None)],
    )


def test_backlog_drain_counts_reconcile_with_input(spark, any_dir):
    backlog_count, scored_count, alert_count, rejected_count = (
        run_sql(any_dir, statement).num_rows
        for statement in (
            "FROM summary_messages",
            alerting_sql.SCORE_RISK_STREAM,
            alerting_sql.STREAM_SUMMARIES_TO_ALERTS,
            f"FROM ({alerting_sql.REJECTED_DELIVERIES}) WHERE topic = 'summary'",
        )
    )
    stage_metrics = backlog.drain_topic_backlog(spark, any_dir).collect()
    assert [metrics[:5] for metrics in stage_metrics] == [
        (
            "score",
            backlog_count,
            scored_count,
            rejected_count,
            backlog_count - scored_count - rejected_count,
        ),
        ("alert", scored_count, alert_count, 0, scored_count - alert_count),
    ]
    for metrics in stage_metrics:
        assert metrics.largest_batch <= math.ceil(backlog_count / 3)
        assert metrics.batches * metrics.largest_batch >= metrics.consumed


def test_interrupted_drain_resumes_from_checkpoint(spark, tmp_path):
    summary_topic, risk_topic = (
        FolderTopic(f"{tmp_path}/{name}", 1) for name in ("summaries", "risks")
    )
    payload_expr = "to_json(named_struct('id', id, 'average_velocity', 9, 'min_ttc', 1)) AS payload"
    summary_topic.publish(spark.range(3, numPartitions=3).selectExpr(payload_expr))
    args = (
        spark,
        summary_topic,
        risk_topic,
        f"{tmp_path}/alerts",
        1.0,
        f"{tmp_path}/progress",
    )
    with pytest.raises(StreamingQueryException), raise_on_call(
        Table, "_record", call=2
    ):
        backlog.drain(*args)
    # The second alert was written before the failure, so the restart reads only the third.
    assert [metrics.consumed for metrics in backlog.drain(*args).collect()] == [0, 1]
    assert_same_rows(
        read_table(spark, f"{tmp_path}/alerts", ALERT_SCHEMA).select("id"),
        ["0", "1", "2"],
    )
