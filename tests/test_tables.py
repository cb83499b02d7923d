"""Tests for table write and batch job idempotency and failure recovery."""

import gzip
import json
from contextvars import Context
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from gapwatch.operators import joins
from gapwatch.plans import drills, ingest, maintenance, steps
from gapwatch.plans.summary import summary_table
from gapwatch.schemas import (
    LONG,
    RECORDING_SCHEMA,
    SUMMARY_SCHEMA,
    TRACK_SCHEMA,
    TRACK_LINE_SCHEMA,
    schema,
)
from gapwatch.settings import RANGES_PER_PARTITION
from gapwatch.sources.scratch import materialise, scratch_path, scratch_scope
from gapwatch.sources.storage import StoragePath
from gapwatch.sources.tables import MergeTable, Table, read_table
from gapwatch.sources.text_files import read_numbered_lines
from tests.helpers import (
    Stopped,
    assert_same_rows,
    timestamp_at,
    configured,
    csv_line,
    make_dataframe,
    raise_on_call,
    track_row,
    write_dataset,
)

COUNTS = schema(key=LONG, total=LONG)


def add_up(stored, changes):
    return stored.union(changes).groupBy("key").agg(F.sum("total").alias("total"))


@pytest.fixture(params=["by path", "by catalog name"])
def name(request, tmp_path):
    return str(tmp_path / "table") if request.param == "by path" else tmp_path.name


def test_replace_overwrites_existing_rows(spark, name):
    table = MergeTable(spark, name, COUNTS, col("key"))
    table.replace(make_dataframe(spark, [(1, 1), (2, 2)], COUNTS))
    table.replace(make_dataframe(spark, [(3, 3)], COUNTS))
    assert_same_rows(read_table(spark, name, COUNTS), [(3, 3)])


@pytest.mark.parametrize("partition_by", [[], ["total"]])
def test_failed_replace_preserves_existing_rows(spark, name, partition_by):
    table = Table(spark, name, COUNTS, partition_by)
    table.replace(make_dataframe(spark, [(1, 1), (2, 2)], COUNTS))
    df = spark.range(4, numPartitions=4).withColumnRenamed("id", "key")
    with pytest.raises(PySparkException, match="broken"):
        table.replace(
            df.withColumn("total", expr("if(key < 3, 9, raise_error('broken'))"))
        )
    assert_same_rows(read_table(spark, name, COUNTS), [(1, 1), (2, 2)])
    table.replace(make_dataframe(spark, [(3, 3)], COUNTS))
    assert_same_rows(read_table(spark, name, COUNTS), [(3, 3)])


@pytest.mark.parametrize("call", [1, 2, 3, 4])
def test_merge_recovers_from_failure_at_any_rename(spark, tmp_path, call):
    def open_table() -> MergeTable:
        return MergeTable(spark, str(tmp_path), COUNTS, col("key"))

    df = make_dataframe(spark, [(1, 1), (2, 1)], COUNTS)
    open_table().replace(df)
    with pytest.raises(Stopped), raise_on_call(StoragePath, "move_to", call):
        open_table().merge(df, add_up, "writer-0")
    open_table().merge(df, add_up, "writer-0")
    assert_same_rows(open_table().read(), [(1, 2), (2, 2)])


@pytest.mark.parametrize("call", [1, 2, 3, 4])
def test_replace_partitions_recovers_from_rename_failure_without_data_loss(
    spark, tmp_path, call
):
    table_schema = schema(total=LONG, site=LONG, day=LONG)

    def open_table() -> Table:
        return Table(spark, str(tmp_path), table_schema, ["site", "day"])

    open_table().replace(
        make_dataframe(spark, [(1, 1, 1), (1, 1, 2), (1, None, 1)], table_schema)
    )
    original_contents = {file.read_bytes() for file in tmp_path.rglob("*.parquet")}
    with pytest.raises(Stopped), raise_on_call(StoragePath, "move_to", call):
        open_table().replace_partitions(
            make_dataframe(spark, [(2, 1, 2), (2, None, 1)], table_schema)
        )
    open_table().replace_partitions(make_dataframe(spark, [(3, 2, 1)], table_schema))
    assert_same_rows(
        open_table().read(), [(1, 1, 1), (2, 1, 2), (2, None, 1), (3, 2, 1)]
    )
    backup_contents = [
        file.read_bytes() for file in (tmp_path / "_replaced").rglob("*.parquet")
    ]
    assert len(backup_contents) == 2 and original_contents.issuperset(backup_contents)


def test_failed_export_preserves_previous_export(spark, tmp_path):
    tracks = make_dataframe(spark, [track_row(id=1), track_row(id=2)])
    ingest.export_json(tracks, str(tmp_path))
    failing_df = materialise(tracks).withColumn(
        "id", expr("if(id < 2, 9L, raise_error('broken'))")
    )
    with pytest.raises(PySparkException, match="broken"):
        ingest.export_json(failing_df, str(tmp_path))
    assert_same_rows(
        ingest.read_json_export(spark, str(tmp_path)).select("id"), [(1,), (2,)]
    )


@pytest.mark.parametrize("recordings", [100, 1000])
def test_small_merge_rewrites_one_partition_regardless_of_table_size(
    spark, tmp_path, recordings
):
    history = [
        track_row(recording_id=recording_id) for recording_id in range(recordings)
    ]
    table = maintenance.store_tracks(make_dataframe(spark, history), str(tmp_path))
    original_files = {file.name for file in tmp_path.rglob("*.parquet")}
    lines = make_dataframe(
        spark, [("a.csv", 1, 40, timestamp_at(5), csv_line(frame=2))], TRACK_LINE_SCHEMA
    )
    assert table.read_near(lines).count() == 32
    with mock.patch.object(
        Table, "_writer", autospec=True, side_effect=Table._writer
    ) as writer_spy:
        maintenance.merge_deliveries(lines, str(tmp_path))
    new_files = [
        file for file in tmp_path.rglob("*.parquet") if file.name not in original_files
    ]
    assert sum(pq.read_metadata(file).num_rows for file in new_files) == 33
    assert writer_spy.call_count == 1 and table.read().count() == recordings + 1


def test_merge_keeps_only_preexisting_file_backups_and_latest_commit_marker(
    spark, tmp_path
):
    df = make_dataframe(spark, [(1, 1)], COUNTS)
    MergeTable(spark, str(tmp_path), COUNTS, col("key")).replace(df)
    [original_file] = tmp_path.rglob("*.parquet")
    table = MergeTable(spark, str(tmp_path), COUNTS, col("key"))
    for batch_id in (0, 1, 2, 1):
        table.merge(df, add_up, f"writer-{batch_id}")
    assert_same_rows(table.read(), [(1, 4)])
    assert [file.name for file in (tmp_path / "_replaced").rglob("*.parquet")] == [
        original_file.name
    ]
    assert [file.name for file in tmp_path.glob("_receipts/writer/[!.]*")] == ["2"]


def test_new_table_has_declared_schema(spark, name):
    Table(spark, name, COUNTS).create()
    assert read_table(spark, name).schema == COUNTS


def test_append_is_idempotent_after_partial_failure(spark, name):
    table = Table(spark, name, COUNTS)
    table.replace(make_dataframe(spark, [(0, 0)], COUNTS))
    df = spark.range(1, 9, numPartitions=4).selectExpr("id AS key", "1 AS total")
    with pytest.raises(Stopped), raise_on_call(StoragePath, "move_to", call=3):
        table.append(df, "load")
    table.append(df, "load")
    table.append(df, "load")
    assert_same_rows(read_table(spark, name, COUNTS), [(0, 0), *df.collect()])


def test_interrupted_merge_with_corrupt_partition_is_recovered_before_next_merge(
    spark, name
):
    table = MergeTable(spark, name, COUNTS, col("key"))
    table.merge(make_dataframe(spark, [(1, 1), (2, 1)], COUNTS), add_up, "first")
    second_batch = make_dataframe(spark, [(2, 10), (3, 10)], COUNTS)
    with pytest.raises(Stopped), raise_on_call(Table, "_apply"):
        table.merge(second_batch, add_up, "second")
    with mock.patch.object(Table, "recover"):
        table.replace_partitions(make_dataframe(spark, [(2, -1)], COUNTS))
    table.merge(make_dataframe(spark, [(3, 100)], COUNTS), add_up, "third")
    table.merge(second_batch, add_up, "second")
    assert_same_rows(read_table(spark, name, COUNTS), [(1, 1), (2, 11), (3, 110)])


def test_merge_rewrites_only_affected_partitions(spark, tmp_path):
    table = MergeTable(spark, str(tmp_path), COUNTS, col("key"))
    table.replace(make_dataframe(spark, [(1, 1), (2, 1)], COUNTS))
    unaffected_files = set((tmp_path / "bucket=1").iterdir())
    table.merge(make_dataframe(spark, [(2, 1)], COUNTS), add_up)
    assert set((tmp_path / "bucket=1").iterdir()) == unaffected_files
    assert not list((tmp_path / "_merges").iterdir())


def test_table_keeps_ranges_per_partition_from_creation(spark, tmp_path):
    df = make_dataframe(spark, [(7, 1)], COUNTS)
    with configured(spark, {RANGES_PER_PARTITION: 4}):
        MergeTable(spark, str(tmp_path), COUNTS, col("key")).replace(df)
    table = MergeTable(spark, str(tmp_path), COUNTS, col("key"))
    table.merge(df, add_up)
    assert_same_rows(table.read(), [(7, 2)])


def test_overwrite_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(ValueError, match="notes.txt"):
        Table(spark, str(tmp_path), COUNTS).replace(make_dataframe(spark, [], COUNTS))
    with pytest.raises(ValueError, match="notes.txt"):
        ingest.export_json(make_dataframe(spark, []), str(tmp_path))
    assert (tmp_path / "notes.txt").exists()


def test_merge_rejects_table_without_bucket_partitions(spark, name):
    df = make_dataframe(spark, [(1, 1)], COUNTS)
    Table(spark, name, COUNTS).replace(df)
    with pytest.raises(ValueError, match="bucket= folders"):
        MergeTable(spark, name, COUNTS, col("key")).merge(df, add_up)
    assert_same_rows(read_table(spark, name), df)


@pytest.mark.parametrize("kind", ["parquet", "json"])
def test_replace_rejects_unrelated_catalog_table(spark, kind):
    spark.range(3).write.format(kind).saveAsTable(f"unrelated_{kind}")
    with pytest.raises(ValueError, match=f"unrelated_{kind}"):
        Table(spark, f"unrelated_{kind}", COUNTS).replace(
            make_dataframe(spark, [], COUNTS)
        )
    assert spark.table(f"unrelated_{kind}").count() == 3


def test_replace_rejects_input_read_from_target_table(spark, tmp_path):
    table_path = str(tmp_path / "my tracks")
    table = maintenance.compact(make_dataframe(spark, [track_row()]), table_path)
    with pytest.raises(ValueError, match="read from it"):
        maintenance.compact(table.read(), table_path)
    assert table.read().count() == 1


def test_scratch_files_are_deleted_on_scope_exit(spark):
    with scratch_scope(spark):
        scratch_dir = StoragePath(spark, scratch_path(spark).rpartition("/")[0])
        assert materialise(spark.range(3)).count() == 3
        assert scratch_dir.exists()
    assert not scratch_dir.exists()


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    # Mock a cluster session with no checkpoint directory configured.
    cluster_session = mock.Mock(
        conf={}, **{"sparkContext.getCheckpointDir.return_value": None}
    )
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        Context().run(scratch_path, cluster_session)


def test_batch_job_is_idempotent_after_failure(spark, tmp_path, name):
    source = tmp_path / "recording.csv"
    lines = [
        ",".join(TRACK_SCHEMA.names),
        csv_line(ttc=5.0),
        "",
        csv_line(ttc=7.0, x_velocity=35.0),
    ]
    source.write_bytes("\r\n".join(lines).encode())
    args = spark, str(source), f"{name}_tracks", name
    with pytest.raises(Stopped), raise_on_call(Table, "replace", call=2):
        ingest.ingest_and_summarise(*args)
    for _ in range(2):
        ingest.ingest_and_summarise(*args)
        assert read_table(spark, f"{name}_tracks").schema == TRACK_SCHEMA
        assert read_table(spark, f"{name}_tracks").count() == 2
        assert_same_rows(
            read_table(spark, name, SUMMARY_SCHEMA), [(7, 30.0, 0.0, 5.0, 7.0)]
        )


def test_interrupted_reload_counts_null_and_duplicate_ids(spark, tmp_path):
    # The nulls and malformed lines are synthetic test data.
    raw_lines = [csv_line(id=7), csv_line(id=8), csv_line(id=8), "", None]
    data_dir = write_dataset(
        tmp_path,
        tracks=[track_row(id=vehicle_id) for vehicle_id in (7, 7, None)],
        stored_summaries=[
            (vehicle_id, None, 1.0, 2.0, 3.0) for vehicle_id in (7, 7, 9, None)
        ],
        track_lines=[
            ("a.csv", line_no, 1, timestamp_at(0), text)
            for line_no, text in enumerate(raw_lines, 1)
        ],
    )
    counts = {
        "tracks": [(7, 2, 2, 1), (8, 0, 0, 2), (None, 1, 1, 0)],
        "summaries": [(7, 2, 2, 1), (8, 0, 0, 1), (9, 1, 1, 0), (None, 1, 1, 0)],
    }
    expected = [(table, *row) for table, rows in counts.items() for row in rows]
    assert_same_rows(drills.interrupted_reload(spark, data_dir), expected)


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path):
    (tmp_path / "big one.csv").write_text(
        "".join(f"{n:>99}\n" for n in range(1, 120_001))
    )
    lines = read_numbered_lines(spark, str(tmp_path))
    matches_source = (col("line_no") == col("line").cast("long")) & (
        lines.file_name == "big one.csv"
    )
    assert lines.count() == lines.filter(matches_source).count() == 120_000


@pytest.mark.parametrize("group_rows", [None, 2])
def test_lines_round_trip_regardless_of_split_boundaries(
    spark, tmp_path, limits, group_rows
):
    # The byte order marks (BOMs) and control characters are synthetic test data.
    prefixes = ["\ufeff", "\ufeff", "", "\ufeff\ufeff", "\x1b\ufeff", "\x1b", ""]
    raw_lines = [*(prefix + csv_line() for prefix in prefixes), csv_line() + "\r"]
    rows = [
        ("a.csv", line_no, 1, timestamp_at(0), text)
        for line_no, text in enumerate(raw_lines, 1)
    ]
    data_dir = write_dataset(tmp_path, track_lines=rows)
    limits(group_rows=group_rows)
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        lines = steps.scan_text_lines(spark, data_dir)
        assert_same_rows(lines.drop("file_name"), enumerate(raw_lines, 1))
        assert ingest.ingest_tracks_csv(spark, data_dir).count() == 3
    assert ingest.quarantine_track_lines(spark, data_dir).count() == 5


def test_export_overwrites_previous_export_with_plain_json(spark, tmp_path):
    for vehicle_id in (1, 2**63 - 1):
        ingest.export_json(
            make_dataframe(spark, [track_row(id=vehicle_id)]), str(tmp_path)
        )
    [line] = "".join(map(Path.read_text, tmp_path.glob("part-*"))).splitlines()
    assert json.loads(line) == {
        key: track_row(id=2**63 - 1)[key] for key in TRACK_SCHEMA.names
    }


def test_tracks_are_exported_as_gzipped_json_lines(spark, tmp_path):
    edge_case_row = track_row(
        id=2**63 - 1, x=0.1 + 0.2, ttc=float("nan"), thw=float("-inf")
    )
    rows = [
        edge_case_row,
        edge_case_row,
        *(track_row(frame=frame, x=frame / 7) for frame in range(500)),
    ]
    exported = ingest.export_tracks_json(spark, write_dataset(tmp_path, tracks=rows))
    assert_same_rows(
        exported, [[row[name] for name in TRACK_SCHEMA.names] for row in rows]
    )
    files = spark.read.format("binaryFile").load(exported.inputFiles()).collect()
    text = b"".join(gzip.decompress(file.content) for file in files)
    assert [list(json.loads(line)) for line in text.splitlines()] == [
        TRACK_SCHEMA.names
    ] * len(rows)
    assert sum(file.length for file in files) < len(text) / 5


def test_merge_deliveries_is_idempotent(spark, tmp_path):
    table = maintenance.loaded_tracks_table(spark, str(tmp_path))
    older_row = track_row(frame=1, loaded_at=timestamp_at(0))
    newer_row = track_row(frame=2, loaded_at=timestamp_at(5))
    table.replace(make_dataframe(spark, [older_row, older_row, newer_row, newer_row]))
    incoming_rows = [
        ("a.csv", n, 1, timestamp_at(5), csv_line(frame=n, x=9.0)) for n in (1, 2, 3)
    ]
    lines = make_dataframe(spark, incoming_rows, TRACK_LINE_SCHEMA)
    with pytest.raises(Stopped), raise_on_call(Table, "_apply"):
        maintenance.merge_deliveries(lines, str(tmp_path))
    expected = [
        newer_row,
        newer_row,
        *(track_row(frame=n, x=9.0, loaded_at=timestamp_at(5)) for n in (1, 3)),
    ]
    for _ in range(2):
        maintenance.merge_deliveries(lines, str(tmp_path))
        assert_same_rows(table.read(), make_dataframe(spark, expected))


@pytest.mark.parametrize(
    "sizes",
    [(None, None), (None, 0), (2, 1)],
    ids=["broadcast", "shuffled", "oversized keys"],
)
def test_merge_handles_nulls_and_duplicates(spark, tmp_path, limits, sizes):
    # The nulls and malformed lines are synthetic test data.
    retained_rows = [
        track_row(frame=1, recording_id=None),
        track_row(frame=2, loaded_at=None),
        track_row(frame=3),
        *(track_row(frame=4, loaded_at=timestamp_at(seconds)) for seconds in (0, 0, 5)),
        *[track_row(frame=None, id=None)] * 3,
    ]
    replaced_rows = [
        track_row(frame=5),
        track_row(frame=5, loaded_at=None),
        *[track_row(frame=6)] * 4,
    ]
    upserts = [
        (None, 1, timestamp_at(5)),
        (1, 3, None),
        *((1, frame, timestamp_at(5)) for frame in (2, 5, 6)),
    ]
    upserts.append((99, 1, timestamp_at(5)))
    lines = [
        ("a.csv", line_no, recording_id, loaded_at, csv_line(frame=frame, x=9.0))
        for line_no, (recording_id, frame, loaded_at) in enumerate(
            [*upserts, (1, 4, timestamp_at(5))]
        )
    ]
    lines += [
        ("b.csv", 1, 1, timestamp_at(9), None),
        ("b.csv", 2, 1, timestamp_at(9), ""),
    ]
    table = maintenance.store_tracks(
        make_dataframe(spark, retained_rows + replaced_rows), str(tmp_path)
    )
    limits(*sizes)
    maintenance.merge_deliveries(
        make_dataframe(spark, lines * 2, TRACK_LINE_SCHEMA), str(tmp_path)
    )
    upserted_rows = [
        track_row(recording_id=recording_id, frame=frame, x=9.0, loaded_at=loaded_at)
        for recording_id, frame, loaded_at in upserts
    ]
    assert_same_rows(table.read(), make_dataframe(spark, retained_rows + upserted_rows))


def test_merge_detects_skewed_key_present_only_in_target(spark, tmp_path, limits):
    stored = [*[track_row(frame=9)] * 4, track_row(frame=1), track_row(frame=2)]
    maintenance.store_tracks(make_dataframe(spark, stored), str(tmp_path))
    incoming_rows = [
        ("a.csv", n, 1, timestamp_at(5), csv_line(frame=n)) for n in (1, 2)
    ]
    limits(group_rows=3, broadcast_rows=1)
    with mock.patch.object(
        joins, "_oversized", wraps=joins._oversized
    ) as skew_check_spy:
        maintenance.merge_deliveries(
            make_dataframe(spark, incoming_rows, TRACK_LINE_SCHEMA), str(tmp_path)
        )
    assert skew_check_spy.call_count == 1


def test_refresh_summaries_is_idempotent(spark, tmp_path):
    table = summary_table(spark, str(tmp_path))
    unaffected_row = (9, None, 1.0, 2.0, 3.0)
    table.replace(
        make_dataframe(
            spark, [(7, 1.0, 1.0, 1.0, 1.0)] * 2 + [unaffected_row] * 2, SUMMARY_SCHEMA
        )
    )
    tracks = make_dataframe(spark, [track_row(ttc=4.0), track_row(id=50)])
    incoming_rows = [
        ("a.csv", vehicle_id, 1, timestamp_at(0), csv_line(id=vehicle_id, ttc=6.0))
        for vehicle_id in (7, 8)
    ]
    for expected_change_type in ("inserted", "updated"):
        lines = make_dataframe(spark, incoming_rows, TRACK_LINE_SCHEMA)
        changes = maintenance.refresh_summaries(lines, tracks, str(tmp_path))
        assert_same_rows(changes, [(7, "updated"), (8, expected_change_type)])
        refreshed_rows = [(7, 25.0, 0.0, 4.0, 6.0), (8, 25.0, 0.0, 6.0, 6.0)]
        assert_same_rows(
            table.read(), [*refreshed_rows, unaffected_row, unaffected_row]
        )


def test_archive_overwrites_only_partitions_present_in_input(spark, tmp_path):
    recordings = make_dataframe(
        spark,
        [(1, 101, timestamp_at(0), None), (2, 101, timestamp_at(600), None)],
        RECORDING_SCHEMA,
    )
    rows = [track_row(recording_id=recording_id) for recording_id in (1, 1, 2, 2, 3, 3)]
    maintenance.archive(make_dataframe(spark, rows), recordings, str(tmp_path))
    table = maintenance.archive(
        make_dataframe(spark, rows[3:5]), recordings, str(tmp_path)
    )
    assert_same_rows(
        maintenance.summarise_archive_partitions(table.read()).select(
            "site_id", "start_day", "total_rows"
        ),
        [
            (101, timestamp_at(0).date(), 2),
            (101, timestamp_at(600).date(), 1),
            (None, None, 1),
        ],
    )
    assert (tmp_path / "site_id=101" / "start_day=2024-03-05").is_dir()
