"""Reconstruct physically consistent trajectories from noisy measurements.

Each vehicle's positions are first made consistent with its measured motion, then overlaps are
resolved within the acceleration limit. Velocity and acceleration are derived from the final
positions, so all three agree exactly, both longitudinally and laterally. Gap and TTC are recomputed.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lag, lead, lit, when, zeroifnull

from gapwatch.functions.numeric import clamp, median_of_three
from gapwatch.functions.risk import DEFAULT_TOLERANCE, is_alert
from gapwatch.models.separation import (
    JUMP_THRESHOLD,
    MAX_ACCELERATION,
    STEP_S,
    Steps,
    track_segment_id,
    resolve_overlaps,
    running_sum,
)
from gapwatch.operators.frames import (
    with_track_window_columns,
    deduplicate_frames,
    lag_within_frames,
    track_window,
)
from gapwatch.operators.leaders import with_leaders
from gapwatch.operators.recordings import PartitionStrategy, run_by_recording
from gapwatch.plans.scoring import compute_vehicle_risks
from gapwatch.schemas import VEHICLE_FRAME_KEY, VEHICLE_KEY
from gapwatch.sources.dataset import load

MOTION_COLUMNS = ["x_velocity", "y_velocity", "x_acceleration", "y_acceleration"]
STATE_COLUMNS = ["lane_id", "x", "y", "width", "height", *MOTION_COLUMNS]
# A position (m) or velocity (m/s) further than this from its local median is a spike.
POSITION_SPIKE_THRESHOLD = 0.5
VELOCITY_SPIKE_THRESHOLD = 2.5
_REACH, _SMOOTHINGS = 2, 4

FrameTransform = Callable[[DataFrame], DataFrame]


def _remove_spikes(name: str, threshold: float) -> Column:
    """Replace spikes with a three-row median, using the nearest three rows at segment boundaries."""
    value = col(name)
    segment_window = track_window("piece")
    previous_value = coalesce(
        lag(name).over(segment_window), lead(name, 2).over(segment_window), value
    )
    next_value = coalesce(
        lead(name).over(segment_window), lag(name, 2).over(segment_window), value
    )
    median = median_of_three(previous_value, value, next_value)
    return when(F.abs(value - median) > threshold, median).otherwise(value)


def _step_length(axis: str) -> Column:
    """Return the displacement since the previous frame, using the end-corrected trapezoidal rule."""
    velocity = col(f"{axis}_velocity")
    acceleration = col(f"{axis}_acceleration")
    correction = (lag_within_frames(acceleration) - acceleration) * STEP_S**2 / 12
    return (lag_within_frames(velocity) + velocity) * STEP_S / 2 + correction


def _for_both_axes(build_steps: Callable[[str], Steps]) -> Steps:
    return [
        x_step | y_step for x_step, y_step in zip(build_steps("x"), build_steps("y"))
    ]


def _integrate_motion(frames: DataFrame) -> DataFrame:
    """Recompute positions by integrating velocity and acceleration, and flag track breaks.

    The integrated path is locally precise but drifts, while measured positions are noisy but do
    not drift. The result is the integrated path plus its smoothed offset to the measurements.
    """

    def build_offset_steps(axis: str) -> Steps:
        velocity, path, offset = (
            f"{axis}_{name}" for name in ("velocity", "path", "offset")
        )
        return [
            {velocity: _remove_spikes(velocity, VELOCITY_SPIKE_THRESHOLD)},
            {path: running_sum(zeroifnull(_step_length(axis)))},
            {offset: col(axis) - col(path)},
            {offset: _remove_spikes(offset, POSITION_SPIKE_THRESHOLD)},
        ]

    def build_smoothing_steps(axis: str) -> Steps:
        offset = f"{axis}_offset"
        smoothing_window = track_window("piece").rowsBetween(-_REACH, _REACH)
        position_step = {axis: col(f"{axis}_path") + col(offset)}
        return [
            *[{offset: avg(offset).over(smoothing_window)}] * _SMOOTHINGS,
            position_step,
        ]

    is_jump = F.abs(col("x_offset") - lag_within_frames("x_offset")) > JUMP_THRESHOLD
    steps = [
        {"piece": running_sum(lag_within_frames("frame").isNull().cast("int"))},
        *_for_both_axes(build_offset_steps),
        {"after_break": coalesce(is_jump, lit(True))},
        {"piece": track_segment_id()},
        *_for_both_axes(build_smoothing_steps),
    ]
    context_frames = len(steps) * _REACH
    integrated = with_track_window_columns(
        frames, *steps, before=context_frames, after=context_frames
    )
    return integrated.select(*frames.columns, "after_break")


def _derive_motion(frames: DataFrame) -> DataFrame:
    """Derive velocity and acceleration from positions using three-point central differences.

    At a segment boundary, the clamped measured acceleration substitutes for the missing neighbour.
    """

    def build_derivative_steps(axis: str) -> Steps:
        velocity = f"{axis}_velocity"
        acceleration = f"{axis}_acceleration"
        segment_window = track_window("piece")
        backward_diff = (col(axis) - lag(axis).over(segment_window)) / STEP_S
        forward_diff = (lead(axis).over(segment_window) - col(axis)) / STEP_S
        measured_acceleration = clamp(acceleration, -MAX_ACCELERATION, MAX_ACCELERATION)
        half_delta_v = col(acceleration) * STEP_S / 2
        return [
            {
                acceleration: coalesce(
                    (forward_diff - backward_diff) / STEP_S, measured_acceleration
                )
            },
            {
                velocity: coalesce(
                    forward_diff - half_delta_v, backward_diff + half_delta_v, velocity
                )
            },
        ]

    steps = [{"piece": track_segment_id()}, *_for_both_axes(build_derivative_steps)]
    return with_track_window_columns(frames, *steps, before=1, after=1).drop("piece")


def _with_ttc(frames: DataFrame, fits_in_task: bool) -> DataFrame:
    """Add the leader, gap and ``ttc`` computed from positions. An undefined ``ttc`` is set to 0."""
    frames_with_leaders = with_leaders(frames, fits_in_task)
    return frames_with_leaders.withColumn("ttc", zeroifnull("rebuilt_ttc")).drop(
        "rebuilt_ttc"
    )


def _select_state_columns(frames: DataFrame) -> DataFrame:
    return frames.select(*VEHICLE_FRAME_KEY, *STATE_COLUMNS)


def latest_states(tracks: DataFrame) -> DataFrame:
    """Deduplicate loaded tracks to one valid state per vehicle and frame for reconstruction."""
    return deduplicate_frames(tracks, *STATE_COLUMNS)


def _correct_trajectories(frames: DataFrame, route: PartitionStrategy) -> DataFrame:
    rows = frames.select(
        *VEHICLE_FRAME_KEY, *STATE_COLUMNS, col("x").alias("measured_x")
    )
    rows = _derive_motion(
        route.gathered(resolve_overlaps(_integrate_motion(rows), route))
    )
    displacement = (col("x") - col("measured_x")).alias("moved_by")
    rows = rows.select(*VEHICLE_FRAME_KEY, *STATE_COLUMNS, displacement, "after_break")
    return _with_ttc(route.handed_on(rows), route.fits)


def reconstruct(
    frames: DataFrame, prepare_frames: FrameTransform = _select_state_columns
) -> DataFrame:
    """Return corrected rows with their longitudinal displacement and recomputed leader, gap and TTC.

    Unless the next row is ``after_break``, its x and y follow exactly from this row's position,
    velocity and acceleration. No acceleration exceeds 10 m/s^2 along either axis. No two bounding
    boxes overlap, and boxes in the same lane do not overlap longitudinally. The result can be
    scored in the same way as the tracks.

    The input is scanned more than once. Prefer passing raw tracks as stored, with ``latest_states``
    as ``prepare_frames``, so that deduplication shares the first shuffle.
    """
    return run_by_recording(
        frames, lambda rows, route: _correct_trajectories(prepare_frames(rows), route)
    )


def compare_risks(
    frames: DataFrame,
    tolerance: float,
    prepare_frames: FrameTransform = _select_state_columns,
) -> DataFrame:
    """Compute each vehicle's risk and alert from stored frames, before and after reconstruction.

    Both sides use the same rows and derive TTC from positions, so only the corrections differ.
    See ``reconstruct`` for ``prepare_frames``.
    """

    def score_vehicles(
        rows: DataFrame, route: PartitionStrategy, prefix: str
    ) -> DataFrame:
        risk_inputs = route.handed_on(
            rows.select(*VEHICLE_KEY, "x_velocity", "x_acceleration", "ttc")
        )
        return compute_vehicle_risks(risk_inputs, fits=route.fits).select(
            *VEHICLE_KEY,
            col("risk").alias(f"{prefix}_risk"),
            is_alert(tolerance).alias(f"{prefix}_alert"),
        )

    def build_comparison(rows: DataFrame, route: PartitionStrategy) -> DataFrame:
        states = route.handed_on(prepare_frames(rows))
        measured = score_vehicles(_with_ttc(states, route.fits), route, "measured")
        corrected = score_vehicles(
            _correct_trajectories(states, route), route, "reconstructed"
        )
        return measured.join(corrected, VEHICLE_KEY)

    return run_by_recording(frames, build_comparison)


def reconstruct_trajectories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return kinematically consistent trajectories with no overlapping vehicles."""
    return reconstruct(load(spark, data_dir, "tracks"), latest_states)


def reconstructed_vehicle_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each vehicle's measured and reconstructed risk to identify alerts caused by noise."""
    return compare_risks(
        load(spark, data_dir, "tracks"), DEFAULT_TOLERANCE, latest_states
    )
