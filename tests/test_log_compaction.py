"""Tests that compacting streaming append logs limits file counts without losing or duplicating rows."""

import pytest
from pyspark.sql.functions import col

from gapwatch.schemas import LONG, schema
from gapwatch.sources import tables
from gapwatch.sources.storage import StoragePath
from gapwatch.streaming import monitoring, monitoring_sql, track_feed, track_feed_sql
from tests.helpers import (
    Stopped,
    assert_matches_sql,
    assert_same_rows,
    make_dataframe,
    raise_on_call,
)

ENTRY = schema(key=LONG, batch=LONG)


@pytest.fixture
def open_log(spark, tmp_path, monkeypatch):
    """Return a function that reopens the log as a new run would. The third write to a partition compacts it."""
    monkeypatch.setattr(tables, "MAX_WRITES_PER_FOLDER", 2)
    return lambda: tables.MergeTable(spark, str(tmp_path), ENTRY, col("key"))


def append(spark, log: tables.MergeTable, batch_id: int, *keys: int) -> None:
    log.append(
        make_dataframe(spark, [(key, batch_id) for key in keys], ENTRY),
        f"writer-{batch_id}",
    )


def test_compacts_only_partitions_over_write_limit_and_removes_replaced_files(
    spark, tmp_path, open_log
):
    log = open_log()
    append(spark, log, 0, 1, 2)
    cold_partition_files = set((tmp_path / "bucket=2").iterdir())
    for batch_id in range(1, 5):
        append(spark, log, batch_id, 1)
        assert len(list(tmp_path.glob("bucket=1/*.parquet"))) <= 2
    assert_same_rows(log.read(), [(2, 0), *((1, batch_id) for batch_id in range(5))])
    assert set((tmp_path / "bucket=2").iterdir()) == cold_partition_files
    assert not (tmp_path / "_replaced").exists()


@pytest.mark.parametrize("call", [1, 2, 3, 4])
def test_compaction_recovers_from_any_failed_rename_and_preserves_existing_files(
    spark, tmp_path, open_log, call
):
    for batch_id in (0, 1):
        append(spark, open_log(), batch_id, 1)
    existing_files = {file.name for file in tmp_path.rglob("*.parquet")}
    with pytest.raises(Stopped), raise_on_call(StoragePath, "move_to", call):
        append(spark, open_log(), 2, 1)
    append(spark, open_log(), 2, 1)
    assert_same_rows(open_log().read(), [(1, 0), (1, 1), (1, 2)])
    assert existing_files <= {file.name for file in tmp_path.rglob("*.parquet")}


@pytest.mark.parametrize(
    "query, statement",
    [
        (monitoring.stream_hourly_risk, monitoring_sql.STREAM_HOURLY_RISK),
        (track_feed.stream_low_ttc_warnings, track_feed_sql.STREAM_LOW_TTC_WARNINGS),
    ],
    ids=["message ids", "critical frames"],
)
def test_compacting_every_batch_preserves_results(
    spark, awkward_dir, monkeypatch, query, statement
):
    monkeypatch.setattr(tables, "MAX_WRITES_PER_FOLDER", 0)
    assert_matches_sql(query(spark, awkward_dir), awkward_dir, statement)
