"""Check that reconstructed trajectories are kinematically consistent, overlap-free and denoised."""

import numpy as np
import pandas as pd
import pytest

from gapwatch.models.reconstruction import (
    compare_risks,
    reconstruct,
    reconstruct_trajectories,
    reconstructed_vehicle_risk,
)
from gapwatch.models.separation import STEP_S
from gapwatch.plans.common_sql import DEDUPLICATED_FRAMES
from gapwatch.schemas import SCENE_KEY, VEHICLE_FRAME_KEY, VEHICLE_KEY
from tests.helpers import assert_matches_sql, make_dataframe, track_row


def to_sorted_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas().sort_values(VEHICLE_FRAME_KEY, ignore_index=True)


def find_overlapping_pairs(
    pdf: pd.DataFrame, join_keys: list[str], *axes: tuple[str, str]
) -> pd.DataFrame:
    pairs = pdf.merge(pdf, on=join_keys, suffixes=("", "_other")).query("id < id_other")
    for start, size in axes:
        pairs = pairs.query(
            f"{start} < {start}_other + {size}_other and {start}_other < {start} + {size}"
        )
    return pairs


def assert_kinematics_agree(pdf: pd.DataFrame) -> None:
    next_rows = pdf.shift(-1)
    is_continuous = next_rows.after_break.eq(False)
    assert (next_rows.frame - pdf.frame)[is_continuous].eq(1).all()
    for axis in "xy":
        velocity = pdf[f"{axis}_velocity"]
        acceleration = pdf[f"{axis}_acceleration"]
        predicted = pdf[axis] + velocity * STEP_S + acceleration * STEP_S**2 / 2
        np.testing.assert_allclose(
            predicted[is_continuous], next_rows[axis][is_continuous], atol=1e-6
        )
        assert acceleration.abs().le(10).all()


def test_preserves_all_frames_without_overlaps(spark, any_dir):
    result_df = reconstruct_trajectories(spark, any_dir)
    all_frames_sql = f"SELECT recording_id, id, frame FROM {DEDUPLICATED_FRAMES}"
    assert_matches_sql(result_df.select(*VEHICLE_FRAME_KEY), any_dir, all_frames_sql)
    pdf = to_sorted_pandas(result_df)
    assert np.isfinite(pdf[["x", "y", "x_velocity", "x_acceleration", "ttc"]]).all(
        axis=None
    )
    assert find_overlapping_pairs(pdf, [*SCENE_KEY, "lane_id"], ("x", "width")).empty
    assert find_overlapping_pairs(pdf, SCENE_KEY, ("x", "width"), ("y", "height")).empty
    assert_kinematics_agree(pdf)


def test_sample_tracks_have_small_displacements_and_no_overlaps(spark, samples):
    pdf = to_sorted_pandas(reconstruct_trajectories(spark, str(samples / "sf0.1")))
    assert find_overlapping_pairs(pdf, SCENE_KEY, ("x", "width"), ("y", "height")).empty
    assert pdf.moved_by.abs().quantile(0.99) < 0.15
    assert_kinematics_agree(pdf)
    assert pdf.after_break.mean() < 0.03
    has_previous_frame = pdf.groupby(VEHICLE_KEY).frame.diff().eq(1)
    assert pdf.after_break[has_previous_frame].mean() < 0.001


def make_noisy_track(first_frame: int) -> tuple[list[dict], pd.DataFrame]:
    rng = np.random.default_rng(9)
    time = np.arange(300) * STEP_S
    ground_truth = pd.DataFrame(
        {
            "x": 25 * time + 8 * np.sin(time / 2),
            "x_velocity": 25 + 4 * np.cos(time / 2),
            "x_acceleration": -2 * np.sin(time / 2),
        }
    )
    observed = ground_truth + rng.normal(size=ground_truth.shape) * [0.1, 0.05, 0.1]
    observed.loc[[0, 100], "x"] += 20
    observed.loc[[150, 299], "x_velocity"] *= 2
    rows = [track_row(frame=first_frame + n, **row) for n, row in observed.iterrows()]
    return rows, ground_truth


def test_removes_noise_and_spikes(spark):
    rows, ground_truth = make_noisy_track(first_frame=100)
    errors = (
        to_sorted_pandas(reconstruct(make_dataframe(spark, rows)))[ground_truth.columns]
        - ground_truth
    )
    assert errors.x.std() < 0.05
    assert errors.x.abs().max() < 0.2
    assert errors.x_velocity.abs().max() < 0.5
    assert errors.x_acceleration.std() < 0.25


def test_block_boundaries_do_not_affect_results(spark):
    within_block, across_blocks = (
        to_sorted_pandas(reconstruct(make_dataframe(spark, make_noisy_track(n)[0])))
        for n in (100, 3995)
    )
    pd.testing.assert_frame_equal(
        within_block.drop(columns="frame"),
        across_blocks.drop(columns="frame"),
        rtol=0,
        atol=1e-8,
    )


@pytest.mark.parametrize("group_rows", [None, 5], ids=["in one task", "spread out"])
def test_resolves_overlaps_evenly_within_lane_and_laterally_across_lanes(
    spark, limits, group_rows
):
    limits(group_rows=group_rows)
    same_lane_rows = [track_row(id=n, x=100.0 + n) for n in range(21)]
    adjacent_lane_rows = [
        track_row(id=30, x=500.0),
        track_row(id=31, x=501.0, y=1.5, lane_id=3),
    ]
    pdf = to_sorted_pandas(
        reconstruct(make_dataframe(spark, same_lane_rows + adjacent_lane_rows))
    )
    np.testing.assert_allclose(pdf.x, [*(110 + 4.1 * np.arange(-10, 11)), 500, 501])
    np.testing.assert_allclose(pdf.y[21:], [-0.3, 1.8])
    assert list(pdf.leader_id[:20]) == list(range(1, 21))


def make_constant_velocity_track(
    vehicle_id: int, frames: range, x: float, velocity: float = 25.0, **overrides
) -> list[dict]:
    return [
        track_row(
            id=vehicle_id,
            frame=n,
            x=x + velocity * n * STEP_S,
            x_velocity=velocity,
            **overrides,
        )
        for n in frames
    ]


def test_overlap_on_both_sides_moves_only_outer_vehicles(spark):
    adjacent_lane_rows = [track_row(id=n, lane_id=n, y=1.5 * n) for n in range(3)]
    np.testing.assert_allclose(
        to_sorted_pandas(reconstruct(make_dataframe(spark, adjacent_lane_rows))).y,
        [-0.6, 1.5, 3.6],
    )


def test_overlap_resolution_preserves_trajectory_continuity(spark):
    full_track = make_constant_velocity_track(1, range(90), x=0.0)
    leader_track = make_constant_velocity_track(2, range(20, 30), x=1.0)
    adjacent_track = make_constant_velocity_track(
        3, range(60, 70), x=0.0, y=0.5, lane_id=3
    )
    pdf = to_sorted_pandas(
        reconstruct(make_dataframe(spark, full_track + leader_track + adjacent_track))
    )
    assert find_overlapping_pairs(pdf, SCENE_KEY, ("x", "width"), ("y", "height")).empty
    assert_kinematics_agree(pdf)
    assert pdf.after_break.sum() == 3


def test_removes_jitter_false_positive_and_keeps_true_alert(spark):
    frames = range(40)
    jitter_track = make_constant_velocity_track(2, frames, x=0.0)
    for row in jitter_track:
        row["x_velocity"] += 0.5 * (-1) ** row["frame"]
    approaching_track = make_constant_velocity_track(4, frames, x=1000.0, velocity=30.0)
    leader_tracks = make_constant_velocity_track(
        1, frames, x=9.0
    ) + make_constant_velocity_track(3, frames, x=1053.0)
    risks_df = compare_risks(
        make_dataframe(spark, leader_tracks + jitter_track + approaching_track),
        tolerance=1.0,
    )
    risks_by_id = {row.id: row for row in risks_df.collect()}
    assert risks_by_id[2].measured_risk == pytest.approx(2.55)
    assert risks_by_id[2].measured_alert and not risks_by_id[2].reconstructed_alert
    assert (
        risks_by_id[4].measured_risk
        == pytest.approx(15)
        == risks_by_id[4].reconstructed_risk
    )
    assert risks_by_id[4].reconstructed_alert


def test_measured_and_reconstructed_alerts_mostly_agree(spark, data_dir):
    risks_df = reconstructed_vehicle_risk(spark, data_dir)
    all_vehicles_sql = f"SELECT DISTINCT recording_id, id FROM {DEDUPLICATED_FRAMES}"
    assert_matches_sql(risks_df.select(*VEHICLE_KEY), data_dir, all_vehicles_sql)
    assert (
        risks_df.where("measured_alert = reconstructed_alert").count()
        >= 0.9 * risks_df.count()
    )
