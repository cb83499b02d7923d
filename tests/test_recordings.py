"""Check that single-task reconstruction uses few shuffles and matches the distributed path."""

from unittest import mock

import pytest

from gapwatch.models import reconstruction
from gapwatch.schemas import VEHICLE_FRAME_KEY
from gapwatch.sources import scratch
from tests.helpers import (
    assert_same_rows,
    configured,
    collect_rows,
    track_row,
    write_dataset,
)


def trip(vehicle_id: int, frames: range, x: float = 0.0, **overrides) -> list[dict]:
    return [track_row(id=vehicle_id, frame=n, x=x + n, **overrides) for n in frames]


@pytest.fixture
def cost_of(spark, tmp_path, capsys):
    """Return a function that counts a query's full materialisations and shuffles on clean data."""
    tracks = (
        trip(1, range(50))
        + trip(2, range(50), 30.0)
        + trip(3, range(50), y=4.0, lane_id=3)
    )
    data_dir = write_dataset(tmp_path, tracks=tracks)
    original_store = scratch._store

    def measure_cost(query) -> tuple[int, int]:
        full_size_dfs = []

        def store_spy(df, *args):
            stored_df = original_store(df, *args)
            if stored_df.count() >= len(tracks):
                full_size_dfs.append(df)
            return stored_df

        with configured(spark, {"spark.sql.adaptive.enabled": False}):
            with mock.patch.object(scratch, "_store", store_spy):
                result_df = query(spark, data_dir)
            for df in [*full_size_dfs, result_df]:
                df.explain()
        return len(full_size_dfs), capsys.readouterr().out.count("- Exchange ")

    return measure_cost


def test_clean_recording_is_materialised_once_and_shuffled_twice(cost_of):
    assert cost_of(reconstruction.reconstruct_trajectories) == (1, 2)


def test_risk_comparison_adds_no_full_materialisation(cost_of):
    num_materialisations, num_shuffles = cost_of(
        reconstruction.reconstructed_vehicle_risk
    )
    assert num_materialisations == 1
    assert num_shuffles <= 3


def test_oversized_recording_risks_match_single_task_path(spark, limits, tmp_path):
    tracks = [
        track_row(
            recording_id=size,
            id=n,
            frame=frame,
            x=30.0 * n + frame,
            x_velocity=25.0 - n,
        )
        for size in (2, 4)
        for n in range(size)
        for frame in range(3)
    ]
    data_dir = write_dataset(tmp_path, tracks=tracks)
    expected = collect_rows(reconstruction.reconstructed_vehicle_risk(spark, data_dir))
    assert sum(None not in row for row in expected) == 4
    limits(group_rows=3)
    assert_same_rows(
        reconstruction.reconstructed_vehicle_risk(spark, data_dir), expected
    )


def test_oversized_recording_trajectories_match_single_task_path(
    spark, limits, tmp_path
):
    overlapping_tracks = trip(1, range(12)) + trip(2, range(12), 3.0)
    overlapping_tracks += trip(3, range(12), y=1.5, lane_id=3) + trip(
        4, range(12), y=3.7, lane_id=4
    )
    swerving_track = trip(1, range(12), recording_id=2)
    swerving_track[6]["y_velocity"] = 1.0
    data_dir = write_dataset(tmp_path, tracks=overlapping_tracks + swerving_track)
    single_task_df = reconstruction.reconstruct_trajectories(spark, data_dir)
    assert single_task_df.select(*VEHICLE_FRAME_KEY).distinct().count() == len(
        overlapping_tracks + swerving_track
    )
    assert single_task_df.filter("abs(y_acceleration) > 10").isEmpty()
    expected = collect_rows(single_task_df)
    limits(group_rows=3)
    assert_same_rows(reconstruction.reconstruct_trajectories(spark, data_dir), expected)
