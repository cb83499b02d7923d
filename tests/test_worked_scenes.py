"""Boundary tests on small traffic scenarios, with hand-computed expected results."""

import pytest

from gapwatch.plans import following, manoeuvres, repair, traffic
from gapwatch.streaming.monitoring import ARRIVAL, match_summaries_to_risks
from tests.helpers import (
    assert_same_rows,
    timestamp_at,
    make_dataframe,
    track_row,
    write_dataset,
)


def test_interpolates_five_missing_frames_but_not_six(spark):
    rows = [
        track_row(frame=1, x=0.0, lane_id=2),
        track_row(frame=7, x=30.0, lane_id=3),
        track_row(frame=14, x=99.0, lane_id=3),
    ]
    assert_same_rows(
        repair.fill_gaps(make_dataframe(spark, rows))
        .filter("filled")
        .select("frame", "x", "lane_id"),
        [(2, 5.0, 2), (3, 10.0, 2), (4, 15.0, 2), (5, 20.0, 2), (6, 25.0, 2)],
    )


def test_leader_is_strictly_ahead_in_direction_of_travel(spark):
    rows = [
        track_row(id=1, x=0.0, x_velocity=30.0, preceding_id=3),
        track_row(id=2, x=24.0, x_velocity=20.0),
        track_row(id=3, x=24.0, x_velocity=-10.0, preceding_id=1),
    ]
    assert_same_rows(
        repair.check_leaders(make_dataframe(spark, rows)).drop("recording_id", "frame"),
        [
            (1, 2, 20.0, 2.0, False),
            (2, None, None, None, True),
            (3, 1, 20.0, 0.5, True),
        ],
    )


def test_fragments_are_stitched_only_to_mutual_best_match(spark):
    rows = [
        track_row(id=30, frame=1, x=0.0),
        track_row(id=20, frame=3, x=10.5),
        track_row(id=21, frame=3, x=9.0),
        track_row(id=10, frame=9, x=40.5),
        track_row(id=11, frame=16, x=75.5),
    ]
    assert_same_rows(
        repair.stitch_fragments(make_dataframe(spark, rows)).drop("recording_id"),
        [
            (30, 30, 1, 3),
            (20, 30, 2, 3),
            (10, 30, 3, 3),
            (21, 21, 1, 1),
            (11, 11, 1, 1),
        ],
    )


def test_overtake_requires_moving_strictly_ahead(spark):
    trajectories = {1: (-30.0, [104.0, 96.0, 88.0]), 2: (-20.0, [100.0, 96.0, 92.0])}
    rows = [
        track_row(
            id=vehicle_id, lane_id=vehicle_id, frame=frame, x=x, x_velocity=velocity
        )
        for vehicle_id, (velocity, xs) in trajectories.items()
        for frame, x in enumerate(xs, 1)
    ]
    assert_same_rows(
        manoeuvres.find_overtakes(make_dataframe(spark, rows)),
        [(1, 1, 2, 3, 1, 2, 10.0)],
    )


@pytest.mark.parametrize(
    "group_rows", [None, 4], ids=["whole scenes", "some crowded scenes"]
)
def test_overtakes_handle_nulls_duplicates_and_position_jumps(
    spark, tmp_path, limits, group_rows
):
    def make_track(recording_id, vehicle_id, lane_id, *xs, **overrides):
        key = {"recording_id": recording_id, "id": vehicle_id, "lane_id": lane_id}
        return [
            track_row(**key, frame=frame, x=x, **overrides)
            for frame, x in enumerate(xs, 4095)
        ]

    # The data quality issues in these rows are synthetic.
    rows = [
        *make_track(1, 1, 1, 0.0, 900.0, x_velocity=30.0),
        *make_track(1, 2, 2, 100.0, 105.0),
        *make_track(1, 3, 3, 500.0, 505.0),
        *make_track(1, 4, 1, 200.0, 205.0),
        *make_track(1, 5, None, 300.0, 305.0),
        *make_track(1, 6, 2, None, 405.0),
        *make_track(1, 7, 2, 600.0, 600.0, x_velocity=0.0),
        *make_track(1, 8, 4, 705.0, 700.0, x_velocity=-25.0),
        *make_track(1, None, 2, 800.0, 805.0),
        *make_track(2, 1, 1, 10.0, 16.0),
        *make_track(2, 2, 2, 10.0, 15.0),
        *make_track(3, 1, 1, 9.0, 15.0),
        *make_track(3, 2, 2, 10.0, 15.0),
        *make_track(4, 1, 1, 0.0, 5.0),
        *make_track(4, 2, 2, 1e300, -1e300),
        *make_track(None, 1, 1, 10.0, 16.0),
        *make_track(None, 2, 2, 10.0, 15.0),
    ]
    limits(group_rows=group_rows)
    assert_same_rows(
        manoeuvres.overtakes(spark, write_dataset(tmp_path, tracks=rows * 2)),
        [
            (1, 1, 2, 4096, 1, 2, 5.0),
            (1, 1, 3, 4096, 1, 3, 5.0),
            (2, 1, 2, 4096, 1, 2, 0.0),
            (4, 1, 2, 4096, 1, 2, 0.0),
        ],
    )


def test_cut_in_impact_window_is_exactly_three_seconds(spark):
    rows = [
        track_row(id=1, frame=5, lane_id=3),
        track_row(id=1, frame=10, following_id=2),
        track_row(id=2, frame=10, preceding_id=1, thw=0.8, ttc=-5.0),
        track_row(id=2, frame=25, ttc=4.0, x_acceleration=-3.0),
        track_row(id=2, frame=26, ttc=1.0, x_acceleration=-8.0),
    ]
    assert_same_rows(
        manoeuvres.find_cut_ins(make_dataframe(spark, rows)),
        [(1, 1, 10, 2, 0.8, 4.0, 3.0)],
    )


def test_braking_wave_branches_and_ends_when_reaction_time_exceeds_limit(spark):
    braking_events = [
        (1, 0, 10),
        (1, 0, 11),
        (2, 1, 12),
        (3, 1, 25),
        (4, 2, 20),
        (5, 4, 36),
    ]
    rows = [
        track_row(
            id=vehicle_id, preceding_id=leader_id, frame=frame, x_acceleration=-2.0
        )
        for vehicle_id, leader_id, frame in braking_events
    ]
    waves = following.find_braking_waves(
        following.find_braking_onsets(make_dataframe(spark, rows))
    )
    assert_same_rows(
        waves.drop("recording_id"), [(1, 10, 4, 4, 2, 25), (5, 36, 1, 1, 0, 36)]
    )


def test_platoons_split_at_missing_or_distant_leaders_and_are_null_for_cycles(spark):
    links = [
        (1, 99, 1.0),
        (2, 1, 1.0),
        (3, 2, 2.9),
        (4, 3, 3.0),
        (5, 5, 1.0),
        (6, 5, 1.0),
    ]
    rows = [
        track_row(id=vehicle_id, preceding_id=leader_id, thw=thw)
        for vehicle_id, leader_id, thw in links
    ]
    expected_cycle_rows = [(vehicle_id, None, None, None) for vehicle_id in (5, 6)]
    assert_same_rows(
        following.find_platoons(make_dataframe(spark, rows)).drop(
            "recording_id", "frame"
        ),
        [(1, 1, 0, 3), (2, 1, 1, 3), (3, 1, 2, 3), (4, 4, 0, 1), *expected_cycle_rows],
    )


def test_detector_crossing_times_are_interpolated_between_frames(spark):
    positions = [(1, 10, 44.0), (1, 11, 49.0), (2, 20, 47.0), (2, 21, 52.0)]
    rows = [
        track_row(id=vehicle_id, frame=frame, x=x) for vehicle_id, frame, x in positions
    ]
    crossings = traffic.find_detector_crossings(make_dataframe(spark, rows)).select(
        "id", "passed_s", "headway_s"
    )
    assert_same_rows(crossings, [(1, 2.16, None), (2, 4.04, 1.88)])


def test_summary_matches_risk_with_lag_from_zero_to_ten_minutes_inclusive(spark):
    summaries = [
        (1, 7, timestamp_at(-0.5)),
        (2, 7, timestamp_at(0)),
        (3, 7, timestamp_at(600)),
        (4, 7, timestamp_at(600.5)),
    ]
    risks = [
        (21, 7, timestamp_at(600)),
        (20, 7, timestamp_at(600)),
        (22, 8, timestamp_at(601)),
    ]
    matches = match_summaries_to_risks(
        make_dataframe(spark, summaries, ARRIVAL), make_dataframe(spark, risks, ARRIVAL)
    )
    assert_same_rows(
        matches.select("message_id", "risk_message_id", "lag_s"),
        [(1, None, None), (2, 20, 600.0), (3, 20, 0.0), (4, None, None)],
    )
