"""End-to-end boundary tests for reports and streams, with hand-computed expected results."""

import json
import math

import pytest

from gapwatch.models import danger
from gapwatch.plans import (
    estimates,
    following,
    messages,
    outliers,
    quality,
    repair,
    scoring,
    sites,
    steps,
    traffic,
)
from gapwatch.streaming import message_tables, monitoring, track_feed
from tests.helpers import assert_same_rows, timestamp_at, track_row, write_dataset

# The base timestamp for tests is ten minutes before midnight.
MIDNIGHT = 600


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that writes the given tables as a dataset and runs a query on it."""
    return lambda query, **tables: query(spark, write_dataset(tmp_path, **tables))


def readings(vehicle_id: int, *ttcs: float, **overrides) -> list[dict]:
    frames = enumerate(map(float, ttcs), 1)
    return [
        track_row(id=vehicle_id, frame=frame, ttc=ttc, **overrides)
        for frame, ttc in frames
    ]


def risk_message(
    message_id: int,
    vehicle_id: int,
    risk: float,
    sent_s: float | None,
    arrived_s: float,
):
    payload = json.dumps(
        {"id": vehicle_id, "risk": risk, "average_velocity": 20, "min_ttc": 5}
    )
    return (
        message_id,
        None if sent_s is None else timestamp_at(sent_s),
        timestamp_at(arrived_s),
        payload,
    )


def test_filter_accepts_nonzero_min_or_max_ttc_but_scoring_requires_nonzero_min(report):
    summaries = [
        (1, 20.0, 0.0, 0.0, 5.0),
        (2, 20.0, 0.0, 0.0, 0.0),
        (3, -20.0, 0.0, 4.0, 0.0),
    ]
    assert_same_rows(
        report(steps.filter_scorable, stored_summaries=summaries), summaries[::2]
    )
    scored = report(steps.project_risk_event, stored_summaries=summaries)
    assert_same_rows(scored, [(3, 5.0, 20.0, 4.0)])


def test_hourly_window_start_and_allowed_lateness_are_inclusive(report):
    rows = [
        risk_message(1, 7, 1.0, MIDNIGHT - 1, MIDNIGHT + 599),
        *[risk_message(2, 7, 3.0, MIDNIGHT, MIDNIGHT)] * 2,
        risk_message(3, 7, 1.0, MIDNIGHT + 3599, MIDNIGHT + 3600),
        risk_message(4, 7, 9.0, MIDNIGHT, MIDNIGHT + 600.001),
        risk_message(5, 7, 9.0, None, MIDNIGHT),
        risk_message(6, 7, math.inf, MIDNIGHT, MIDNIGHT),
    ]
    assert_same_rows(
        report(monitoring.stream_hourly_risk, risk_messages=rows),
        [
            (timestamp_at(MIDNIGHT - 3600), 1, 0, 1.0, 1.0),
            (timestamp_at(MIDNIGHT), 2, 1, 2.0, 3.0),
        ],
    )


def test_out_of_order_alert_merges_sessions_at_exact_gap_limit(report):
    rows = [
        risk_message(1, 7, 2.0, 0, 0),
        risk_message(2, 7, 3.0, 1200, 1100),
        risk_message(3, 7, 1.0, 1500, 1150),
        risk_message(4, 7, 4.0, 600, 1200),
        risk_message(5, 7, 5.0, 1800.001, 1801),
    ]
    assert_same_rows(
        report(monitoring.stream_alert_sessions, risk_messages=rows),
        [
            (7, timestamp_at(0), timestamp_at(1200), 3, 4.0),
            (7, timestamp_at(1800.001), timestamp_at(1800.001), 1, 5.0),
        ],
    )


def test_latest_risk_uses_event_time_and_alerts_are_deduplicated(report):
    rows = [
        risk_message(1, 7, 2, 10, 10),
        risk_message(2, 7, 1.0, 10, 11),
        risk_message(3, 7, 2.0, 9, 500_000),
        risk_message(4, 8, 3.0, None, 30),
    ]
    assert_same_rows(
        report(message_tables.stream_latest_risk, risk_messages=rows),
        [
            (7, 2, timestamp_at(10), 1.0, 20.0, 5.0, False),
            (8, 4, timestamp_at(30), 3.0, 20.0, 5.0, True),
        ],
    )
    assert_same_rows(
        report(message_tables.stream_alerts_once, risk_messages=rows),
        [
            ("7", 2.0, 20.0, 5.0, timestamp_at(10)),
            ("8", 3.0, 20.0, 5.0, timestamp_at(30)),
        ],
    )


def test_late_frame_triggers_warning_and_correction_does_not_retract_it(report):
    rows = readings(1, 1, 1, 1, 1, 1, 1) + readings(2, 1, 1, 1, 1, 3, 1)
    rows[2]["loaded_at"] = timestamp_at(9000)
    rows.append(track_row(id=1, frame=1, ttc=50.0, loaded_at=timestamp_at(5)))
    assert_same_rows(
        report(track_feed.stream_low_ttc_warnings, tracks=rows),
        [(1, 1, timestamp_at(9000), 1)],
    )


def test_late_readings_reclassify_earlier_reading_as_outlier(report):
    rows = readings(1, 1, 10, 10) + readings(1, 10, 10, loaded_at=timestamp_at(9000))
    risks = report(track_feed.stream_vehicle_risk, tracks=rows)
    assert_same_rows(risks, [(1, 1, 5, 25.0, 10.0, 2.5)])


def test_speed_window_includes_start_and_excludes_end(report):
    rows = [
        track_row(frame=149, x_velocity=-10.0, ttc=2.0),
        track_row(frame=150, x_velocity=30.0, loaded_at=timestamp_at(630)),
        track_row(frame=150, x_velocity=99.0, loaded_at=timestamp_at(630.001)),
    ]
    site_speeds = report(
        track_feed.stream_site_speeds,
        tracks=rows,
        recordings=[(1, 5, timestamp_at(0), None)],
    )
    assert_same_rows(
        site_speeds.drop("site_id", "lane_id"),
        [
            (timestamp_at(-30), 1, 10.0, 1),
            (timestamp_at(0), 2, 20.0, 1),
            (timestamp_at(30), 1, 30.0, 0),
        ],
    )


def test_delivery_metrics_count_each_message_once(report):
    rows = [*[risk_message(1, 7, 1, -600, 0)] * 3, risk_message(2, 7, 1, -700, 0)]
    rows.append(risk_message(3, 7, 1, None, MIDNIGHT))
    assert_same_rows(
        report(messages.topic_delivery_report, risk_messages=rows).drop("topic"),
        [
            (timestamp_at(0).date(), 2, 2, 1, 650.0, 699.0),
            (timestamp_at(MIDNIGHT).date(), 1, 0, 1, None, None),
        ],
    )


def test_iqr_fences_are_inclusive_and_excluded_close_approaches_are_reported(report):
    # The quartiles are 10 and 12, so the IQR fences are 7 and 15.
    rows = readings(1, 7, 10, 11, 12, 15) + readings(2, 6.9, 10, 11, 12, 15.1)
    rows += readings(3, math.nan, 2) + readings(4, -1, 0, 0, 1)
    assert_same_rows(
        report(outliers.kept_frame_counts, tracks=rows).drop("total_rows"),
        [
            (1, 0, 0, 0, 0, 5, 0),
            (2, 0, 1, 1, 0, 3, 0),
            (3, 2, 0, 0, 0, 0, 0),
            (4, 0, 0, 0, 1, 3, 2),
        ],
    )
    assert_same_rows(
        report(outliers.hidden_close_approaches, tracks=rows),
        [(2, 6.9, "below_fence", 1, 1, 10.0), (3, 2.0, "voided", 1, 2, 0.0)],
    )


def test_wider_iqr_fences_keep_lower_ttc_and_trigger_alert(report):
    sweep = report(
        outliers.fence_tolerance_sweep, tracks=readings(1, 4, 10, 11, 12, 15)
    )
    assert_same_rows(
        sweep.filter("risk_tolerance = 5").drop("risk_tolerance"),
        [(0.5, 3, 1, 0), (1.5, 4, 1, 0), (3.0, 5, 1, 1)],
    )


def test_iterative_iqr_filter_removes_successive_outliers(report):
    # The upper fence is 14.125 in the first iteration and 7 in the second.
    rows = readings(1, 1, 2, 3, 4, 8, 100, 0, -5) + readings(2, 0)
    assert_same_rows(
        report(outliers.iterated_ttc_fences, tracks=rows), [(1, 6, 4, 2, 1.0, 4.0)]
    )


def test_tied_risks_share_rank_and_percentile(report):
    vehicle_stats = [(1, 8, 2), (1, 2, 2), (2, -4, 2), (3, 2, 1), (4, 1, 1), (5, 1, 0)]
    summaries = [
        (vehicle_id, velocity, 0.0, ttc, 9.0)
        for vehicle_id, velocity, ttc in vehicle_stats
    ]
    assert_same_rows(
        report(scoring.risk_percentile_ranks, stored_summaries=summaries),
        [(1, 4.0, 1, 100.0), (2, 2.0, 2, 75.0), (3, 2.0, 2, 75.0), (4, 1.0, 4, 25.0)],
    )


def test_smoothing_window_spans_two_frames_on_each_side(report):
    kinematics = [
        (1, 0.0, 10.0, 1.0),
        (3, 8.0, 30.0, 2.0),
        (4, 15.0, 99.0, 6.0),
        (7, 50.0, 5.0, 0.0),
    ]
    rows = [
        track_row(frame=n, x=x, x_velocity=v, x_acceleration=a)
        for n, x, v, a in kinematics
    ]
    assert_same_rows(
        report(repair.smooth_kinematics, tracks=rows).drop(
            "recording_id", "id", "window_rows"
        ),
        [
            (1, 20.0, 1.5, 20.0),
            (3, 30.0, 3.0, 25.0),
            (4, 64.5, 4.0, 35.0),
            (7, 5.0, 0.0, None),
        ],
    )


def test_trajectory_is_sorted_by_frame_and_duration_excludes_gaps(report):
    rows = [
        track_row(frame=9000, x=1.0, x_velocity=0.0, x_acceleration=5.0),
        track_row(frame=2, x=7.0),
        track_row(
            frame=2,
            x=2.0,
            x_velocity=-30.0,
            x_acceleration=4.0,
            loaded_at=timestamp_at(1),
        ),
    ]
    assert_same_rows(
        report(traffic.assemble_trajectories, tracks=rows).select(
            "points", "frames", "xs"
        ),
        [(2, [2, 9000], [2.0, 1.0])],
    )
    vehicle_stats = report(traffic.vehicle_speed_and_time, tracks=rows)
    assert_same_rows(vehicle_stats, [(1, 7, 2, 9000, 0.4, 30.0, 15.0, -2.0)])


def test_jams_connect_edge_adjacent_slow_cells_but_not_diagonal_cells(report):
    samples = [(49, -0.1, -10.0), (50, -100.0, 14.0), (100, 0.0, 5.0), (50, 99.9, 15.0)]
    rows = [
        track_row(id=vehicle_id, frame=frame, x=x, x_velocity=velocity)
        for vehicle_id, (frame, x, velocity) in enumerate(samples)
    ]
    flow = report(traffic.lane_flow_density, tracks=rows)
    assert_same_rows(
        flow.select("time_cell", "road_cell", "density_per_km", "flow_per_hour"),
        [(0, -1, 0.2, 7.2), (1, -1, 0.2, 10.08), (2, 0, 0.2, 3.6), (1, 0, 0.2, 10.8)],
    )
    jams = report(traffic.traffic_jams, tracks=rows)
    jam_stats = jams.select("first_time_cell", "cells", "mean_speed")
    assert_same_rows(jam_stats, [(0, 2, 12.0), (2, 1, 5.0)])


def test_following_pair_requires_leader_in_same_frame_and_deceleration_skips_zero_gap(
    report,
):
    gaps = [(1, 10.0), (2, 0.0), (3, 1.0)]
    rows = [track_row(frame=frame, dhw=gap, preceding_id=8) for frame, gap in gaps]
    rows += [
        track_row(id=8, frame=frame, x_velocity=15.0, preceding_id=8)
        for frame in (1, 2)
    ]
    pairs = report(following.car_following_pairs, tracks=rows)
    assert_same_rows(pairs, [(1, 7, 8, 2, 1, 2, 5.0, 0.0, 5.0)])


def test_neighbour_links_are_classified_by_first_matching_rule(report):
    links = [(1, 1, 1, 2), (2, 2, 3, 9), (3, 3, 4, 1), (4, 3, 0, 2)]
    rows = [
        track_row(
            id=vehicle_id,
            lane_id=lane_id,
            preceding_id=leader_id,
            left_alongside_id=alongside_id,
        )
        for vehicle_id, lane_id, leader_id, alongside_id in links
    ]
    assert_same_rows(
        report(quality.neighbour_link_audit, tracks=rows),
        [(1, "preceding_id", 3, 1, 0, 1, 1), (1, "left_alongside_id", 4, 0, 1, 1, 2)],
    )


def test_duplicate_nans_and_signed_zeros_are_not_conflicts(report):
    positions = [
        (1, math.nan),
        (1, math.nan),
        (2, 0.0),
        (2, -0.0),
        (4, 3.0),
        (4, -math.inf),
    ]
    rows = [
        track_row(frame=frame, x=x, loaded_at=timestamp_at(n))
        for n, (frame, x) in enumerate(positions)
    ]
    rows.append(track_row(recording_id=2, x=3.0))
    assert_same_rows(
        report(
            quality.recording_quality_report,
            tracks=rows,
            recordings=[(2, None, None, None)],
        ),
        [(1, 6, 1, 3, 1, 3, 1, 1, False), (2, 1, 1, 0, 0, 0, 0, 1, True)],
    )
    profile = report(quality.track_column_profile, tracks=rows).filter(
        "column_name = 'x'"
    )
    assert_same_rows(profile, [("x", 2, 1, 4, 2, 0.0, 3.0, 1.5, 1.5)])


def test_summary_is_outdated_if_any_duplicate_mismatches(report):
    rows = readings(1, 5) + readings(2, 5) + readings(3, 25)
    summaries = [
        (1, 25.0, 0.0, 5.0, 5.0),
        (2, 25.0, 0.0, 5.0, 5.0),
        (2, 25.0, None, 5.0, 5.0),
    ]
    assert_same_rows(
        report(quality.stale_summaries, tracks=rows, stored_summaries=summaries),
        [(2, "outdated", True, True), (3, "missing", False, False)],
    )


def test_heavy_hitter_threshold_includes_exactly_half_a_percent(report):
    rows = readings(1, 0) + readings(2, 0, 0) + readings(3, *[0] * 397)
    assert_same_rows(
        report(estimates.heavy_vehicle_ids, tracks=rows), [(2, 2, 400), (3, 397, 400)]
    )


def test_tied_reviews_are_labelled_not_dangerous(report):
    rows = readings(1, 5) + readings(2, 5) + readings(3, 25) + readings(4, 5)
    vehicle_labels = [(1, True), (2, True), (2, False), (3, True), (4, None)]
    reviews = [
        (review_id, 1, *vehicle_label, None)
        for review_id, vehicle_label in enumerate(vehicle_labels)
    ]
    accuracy = report(
        danger.alert_accuracy_by_tolerance, tracks=rows, vehicle_reviews=reviews
    )
    assert_same_rows(
        accuracy.filter("risk_tolerance = 1"), [(1.0, 3, 2, 2, 1, 0.5, 0.5)]
    )


def test_rollup_groups_null_site_and_weather_separately(report):
    rows = readings(1, 5) + readings(2, 25) + readings(1, 0, recording_id=2)
    rollup = report(
        sites.alert_rate_rollup,
        tracks=rows,
        recordings=[(1, 5, timestamp_at(599), " Rain ")],
    )
    assert_same_rows(
        rollup,
        [
            ("site", 5, None, None, 2, 2, 1, 0.5),
            ("site_hour", 5, 23, None, 2, 2, 1, 0.5),
            ("weather", None, None, "rain", 2, 2, 1, 0.5),
            *(
                (level, None, None, None, 1, 0, 0, 0.0)
                for level in ("site", "site_hour", "weather")
            ),
            ("total", None, None, None, 3, 2, 1, 1 / 3),
        ],
    )


def test_top_ten_breaks_ties_by_lowest_id(report):
    rows = [
        row
        for vehicle_id in range(12)
        for row in readings(vehicle_id, 1 if vehicle_id == 11 else 5)
    ]
    top_vehicles = report(sites.top_risk_vehicles_by_site, tracks=rows)
    assert_same_rows(
        top_vehicles.select("risk_rank", "id"), enumerate([11, *range(9)], 1)
    )


def test_hotspots_count_distinct_vehicles_and_share_rank_on_ties(report):
    rows = (
        readings(1, 1, 2, x=-0.1) + readings(2, 2.9, 3, x=19.9) + readings(3, 0, x=20.0)
    )
    assert_same_rows(
        report(sites.risk_hotspots, tracks=rows, recordings=[(1, 5, None, None)]),
        [
            (5, 2, -1, 2, 2, 1, 1.0, 1),
            (5, 2, 0, 2, 1, 1, 0.5, 1),
            (5, 2, 1, 1, 0, 0, 0.0, 3),
        ],
    )


def test_driving_at_the_limit_is_not_speeding(report):
    rows = [
        track_row(id=n, x_velocity=velocity)
        for n, velocity in enumerate([10.0, 20.0, -30.0])
    ]
    site_rows = [(5, "a", 2, 20.0), (6, "b", 2, None)]
    assert_same_rows(
        report(
            sites.speeding_by_site,
            tracks=rows,
            recordings=[(1, 5, None, None)],
            sites=site_rows,
        ),
        [(5, 3, 20.0, 27.0, 1), (6, 0, None, None, None)],
    )
