"""Iteratively resolve bounding box overlaps while enforcing the acceleration limit.

The displacement needed to separate boxes is computed per frame, then smoothed over neighbouring
frames. Smoothing can introduce new overlaps, so the two steps alternate until both constraints
hold. Each iteration processes only the recordings that still violate a constraint. A longitudinal
iteration shuffles and materialises a recording only once if it fits in a single task.
"""

import math
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    bool_and,
    col,
    desc,
    expr,
    greatest,
    lag,
    lead,
    least,
    lit,
    when,
)

from gapwatch.functions.numeric import clamp
from gapwatch.operators.frames import (
    with_track_window_columns,
    lag_within_frames,
    track_window,
)
from gapwatch.operators.joins import lookup_join
from gapwatch.operators.leaders import LANE_KEY
from gapwatch.operators.proximity import Axis, find_overlapping_pairs
from gapwatch.operators.recordings import RECORDING_KEY, PartitionStrategy
from gapwatch.operators.running import RunningAggregate, with_running_aggregates
from gapwatch.plans.conflicts import CELL_LENGTH, CELL_WIDTH
from gapwatch.schemas import FRAMES_PER_SECOND, SCENE_KEY, VEHICLE_FRAME_KEY
from gapwatch.sources.scratch import materialise

STEP_S = 1 / FRAMES_PER_SECOND
MAX_ACCELERATION = 10.0
# Gap in metres between two boxes after they have been separated.
CLEARANCE = 0.1
# A persistent single-frame shift above this many metres is a track break, not real motion.
JUMP_THRESHOLD = 1.0
# Corrections target values inside the limits so that they converge in a few iterations.
_EASED_ACCELERATION, _OVERSHOOT = 9.0, 0.5
_NEGLIGIBLE_DISPLACEMENT = CLEARANCE / 4
# Boxes extending beyond this many metres are skipped, as the clearance would be lost to rounding.
_MAX_VALID_METRES = 1e12
_EASING_FRAMES, _RELAXATIONS = 4, 3
_INFLUENCE_RADIUS_FRAMES = 1 + 4 * _EASING_FRAMES + 2 * _RELAXATIONS
# An iteration has stalled if a recording's total violation exceeds this fraction of its best so far.
_CONVERGENCE_RATIO = 0.8

Steps = list[dict[str, Column]]


def running_sum(value: Column) -> Column:
    """Return a per-vehicle cumulative sum, for use in ``with_track_window_columns`` steps."""
    return F.sum(value).over(track_window().rowsBetween(Window.unboundedPreceding, 0))


def track_segment_id() -> Column:
    """Return a per-vehicle segment ID that increments at each ``after_break`` row."""
    return running_sum(col("after_break").cast("int"))


def _zero_if_out_of_range(metres: Column) -> Column:
    return when(F.abs(metres) < _MAX_VALID_METRES, metres).otherwise(0.0)


def _extent(size_col: str) -> Column:
    return greatest(size_col, lit(0.0))


def _with_displacement(
    rows: DataFrame,
    group_keys: list[str],
    position_col: str,
    size_col: str,
    tiebreak_col: str,
    route: PartitionStrategy,
) -> DataFrame:
    """Add ``push``, the minimax displacement that separates a group's boxes and preserves order.

    After subtracting the space required by all preceding boxes, positions must be non-decreasing.
    The closest such sequence is the midpoint of the forward running maximum and the backward
    running minimum (L-infinity isotonic regression).
    """
    is_valid = F.abs(position_col) + _extent(size_col) < _MAX_VALID_METRES
    required_space = when(is_valid, _extent(size_col) + CLEARANCE)
    centre = col(position_col) + _extent(size_col) / 2
    slack = col(position_col) - (col("room_so_far") - required_space)
    ascending = [centre.asc(), asc(tiebreak_col)]
    descending = [centre.desc(), desc(tiebreak_col)]
    with_bounds = with_running_aggregates(
        rows,
        group_keys,
        RunningAggregate("room_so_far", "sum", required_space, ascending),
        RunningAggregate("pushed_up", "max", slack, ascending),
        RunningAggregate("pushed_down", "min", slack, descending),
        fits=route.fits,
    )
    displacement = (col("pushed_up") + col("pushed_down")) / 2 - slack
    return with_bounds.select(
        *rows.columns, _zero_if_out_of_range(displacement).alias("push")
    )


def _box_end_columns() -> dict[str, Column]:
    return {"x_end": col("x") + _extent("width"), "y_end": col("y") + _extent("height")}


def _flag_overlap_candidates(rows: DataFrame) -> DataFrame:
    """Flag every overlapping box as ``near``, allowing a few false positives.

    Each frame is split into lateral bands so that no box spans two of them. Boxes can overlap only
    if they are in the same band and their longitudinal intervals intersect.
    """
    x_end, y_end = _box_end_columns().values()
    lateral_window = Window.partitionBy(*SCENE_KEY).orderBy("y", "id")
    longitudinal_window = Window.partitionBy(*SCENE_KEY, "band").orderBy("x", "id")
    preceding_rows = Window.unboundedPreceding, -1
    continues_band = F.max(y_end).over(
        lateral_window.rowsBetween(*preceding_rows)
    ) >= col("y")
    overlaps_preceding = F.max(x_end).over(
        longitudinal_window.rowsBetween(*preceding_rows)
    ) >= col("x")
    return (
        rows.withColumn("band", when(continues_band, 0).otherwise(1))
        .withColumn("band", F.sum("band").over(lateral_window))
        .withColumn(
            "near", overlaps_preceding | (lead("x").over(longitudinal_window) <= x_end)
        )
        .drop("band")
    )


def _with_longitudinal_displacement(
    rows: DataFrame, route: PartitionStrategy
) -> DataFrame:
    displacements = _with_displacement(rows, LANE_KEY, "x", "width", "id", route)
    return _flag_overlap_candidates(displacements) if route.fits else displacements


def _select_valid_boxes(rows: DataFrame) -> DataFrame:
    end_columns = _box_end_columns()
    boxes = rows.withColumns(end_columns).select(
        *VEHICLE_FRAME_KEY, "lane_id", "x", "y", *end_columns
    )
    return boxes.filter(
        greatest(*map(F.abs, ["x", "y", *end_columns])) < _MAX_VALID_METRES
    )


def _find_overlaps(boxes: DataFrame) -> DataFrame:
    """Return the key of one box from each overlapping pair."""
    axes = [Axis("x", "x_end", CELL_LENGTH), Axis("y", "y_end", CELL_WIDTH)]
    return (
        find_overlapping_pairs(boxes, SCENE_KEY, axes)
        .filter("a.x < b.x_end AND b.x < a.x_end AND a.y < b.y_end AND b.y < a.y_end")
        .select(*SCENE_KEY, "a.id", lit(True).alias("clashes"))
        .distinct()
    )


def _with_lateral_displacement(rows: DataFrame, route: PartitionStrategy) -> DataFrame:
    """Add the lateral ``push`` separating lanes in each contiguous traffic cluster with overlaps."""
    boxes = _select_valid_boxes(rows)
    overlaps = materialise(_find_overlaps(_select_valid_boxes(rows.filter("near"))))
    overlap_count = overlaps.count()
    if overlap_count == 0:
        return rows.withColumn("push", lit(0.0))
    affected_boxes = lookup_join(
        boxes,
        overlaps.select(*SCENE_KEY).distinct(),
        SCENE_KEY,
        "left_semi",
        overlap_count,
    )
    x_order = [col("x"), col("id")]
    clustered_boxes = materialise(
        with_running_aggregates(
            materialise(
                lookup_join(
                    affected_boxes, overlaps, VEHICLE_FRAME_KEY, "left", overlap_count
                )
            ),
            SCENE_KEY,
            RunningAggregate("reached", "max", col("x_end"), x_order, inclusive=False),
            RunningAggregate("stretch", "sum", expr("if(x <= reached, 0, 1)"), x_order),
        )
    )
    cluster_key = [*SCENE_KEY, "stretch"]
    clusters_with_overlaps = materialise(
        clustered_boxes.filter("clashes").select(*cluster_key).distinct()
    )
    lane_extents = materialise(
        lookup_join(
            clustered_boxes,
            clusters_with_overlaps,
            cluster_key,
            "left_semi",
            overlap_count,
        )
        .groupBy(*cluster_key, "lane_id")
        .agg(F.min("y").alias("low"), (F.max("y_end") - F.min("y")).alias("breadth"))
    )
    lane_displacements = materialise(
        _with_displacement(
            lane_extents, cluster_key, "low", "breadth", "lane_id", route
        )
    )
    box_displacements = lookup_join(
        clustered_boxes, lane_displacements, [*cluster_key, "lane_id"]
    ).select(*VEHICLE_FRAME_KEY, "push")
    return lookup_join(
        rows, materialise(box_displacements), VEHICLE_FRAME_KEY, "left"
    ).fillna(0.0, "push")


def _second_difference(name: str, pad_value: float | None = None) -> Column:
    """Return the second difference of a column within a track segment (``piece``)."""
    segment_window = track_window("piece")
    previous_value, next_value = (
        offset_fn(name, 1, pad_value).over(segment_window) for offset_fn in (lag, lead)
    )
    return (next_value - col(name)) - (col(name) - previous_value)


def _excess_curvature(position_col: str, max_acceleration: float) -> Column:
    """Return the signed excess, in metres, of the second difference over the acceleration limit."""
    curvature = _second_difference(position_col)
    limit = max_acceleration * STEP_S**2
    return _zero_if_out_of_range(curvature - clamp(curvature, -limit, limit))


def _smoothing_steps(displacements: dict[str, Column]) -> Steps:
    """Build steps that compute a smooth, non-negative upper envelope of each displacement."""
    avg_window = track_window("piece").rowsBetween(-_EASING_FRAMES, _EASING_FRAMES)
    max_window = track_window("piece").rowsBetween(
        -2 * _EASING_FRAMES, 2 * _EASING_FRAMES
    )
    rolling_max = {
        name: F.max(greatest(displacement, lit(0.0))).over(max_window)
        for name, displacement in displacements.items()
    }
    return [
        rolling_max,
        *[{name: avg(name).over(avg_window) for name in displacements}] * 2,
    ]


def _correction_steps(position_col: str) -> Steps:
    """Build steps that apply smoothed displacements and then relax excess curvature.

    When measurements show two vehicles passing through each other, their displacements change sign
    abruptly. This is physically impossible, so the tracks are split there. Tracks are also split
    around the constraint violations of a ``stalled`` recording.
    """
    position = col(position_col)
    displacement = col("push")
    has_violation = col("fault") > 0
    changes_sign = displacement * lag_within_frames(displacement) < -(
        _NEGLIGIBLE_DISPLACEMENT**2
    )
    is_reversal = changes_sign & (
        F.abs(displacement - lag_within_frames(displacement)) > JUMP_THRESHOLD
    )
    is_forced_break = col("stalled") & (
        has_violation | lag_within_frames(has_violation)
    )
    is_exact = col("alone") | col("stalled")
    padded_displacement = displacement + when(is_exact, 0.0).otherwise(
        clamp(3 * displacement, -_OVERSHOOT, _OVERSHOOT)
    )
    relaxation = [
        {"excess": _excess_curvature(position_col, _EASED_ACCELERATION)},
        {position_col: position - _second_difference("excess", 0.0) / 8},
    ]
    return [
        {"after_break": col("after_break") | is_reversal | is_forced_break},
        {"piece": track_segment_id()},
        *_smoothing_steps({"up": padded_displacement, "down": -padded_displacement}),
        {position_col: position + col("up") - col("down")},
        *relaxation * _RELAXATIONS,
    ]


def _validation_steps(position_col: str) -> Steps:
    """Build steps that add ``fault``, each row's constraint violation in metres.

    They also flag single-row segments (``alone``) and excessive lateral acceleration (``swerves``).
    """
    abs_displacement = F.abs("push")
    overlap = when(
        abs_displacement > _NEGLIGIBLE_DISPLACEMENT, abs_displacement
    ).otherwise(0.0)
    is_segment_end = lead("after_break", 1, True).over(track_window())
    return [
        {"piece": track_segment_id(), "alone": col("after_break") & is_segment_end},
        {
            "fault": overlap + F.abs(_excess_curvature(position_col, MAX_ACCELERATION)),
            "swerves": _excess_curvature("y", MAX_ACCELERATION) != 0,
        },
    ]


def _correct_until_converged(
    rows: DataFrame,
    position_col: str,
    add_displacement: Callable[[DataFrame, PartitionStrategy], DataFrame],
    prepare_next_iteration: Callable[[DataFrame], DataFrame],
    route: PartitionStrategy,
) -> DataFrame:
    """Correct one coordinate until no recording violates a constraint.

    Corrected rows are passed through ``prepare_next_iteration``. The loop terminates because each
    iteration either reduces a recording's total violation by a minimum fraction or splits the
    violating rows into single-row segments, which are displaced exactly. Only rounding error can
    prevent this, so a recording is also returned as is after two iterations that achieve neither.
    """
    columns = rows.columns
    completed = []
    key = RECORDING_KEY
    validation_steps = _validation_steps(position_col)
    correction_steps = _correction_steps(position_col)
    total_violation = col("faults")
    rows = rows.withColumns({"least": lit(math.inf), "idle": lit(0)})
    while True:
        validated = materialise(
            with_track_window_columns(
                add_displacement(rows, route), *validation_steps, before=1, after=1
            )
        )
        unconverged = materialise(
            validated.filter("fault > 0")
            .groupBy(*key, "least", "idle")
            .agg(F.sum("fault").alias("faults"), bool_and("alone").alias("all_alone"))
            .withColumn("stalled", total_violation > _CONVERGENCE_RATIO * col("least"))
            .select(
                *key,
                "stalled",
                least("least", total_violation).alias("least"),
                expr("if(stalled AND all_alone, idle + 1, 0)").alias("idle"),
            )
            .filter("idle < 2")
        )
        unconverged_count = unconverged.count()
        completed.append(
            lookup_join(
                validated, unconverged, key, "left_anti", unconverged_count
            ).select(*columns)
        )
        if unconverged_count == 0:
            return reduce(DataFrame.union, completed)
        pending = lookup_join(
            validated.drop("least", "idle"), unconverged, key, size=unconverged_count
        )
        corrected = with_track_window_columns(
            route.gathered(pending),
            *correction_steps,
            before=_INFLUENCE_RADIUS_FRAMES,
            after=_INFLUENCE_RADIUS_FRAMES,
        )
        rows = prepare_next_iteration(corrected.select(*columns, "least", "idle"))


def _correct_lateral_positions(rows: DataFrame, route: PartitionStrategy) -> DataFrame:
    """Correct ``y``, skipping valid recordings when flags from the longitudinal stage exist."""
    if not route.fits:
        return _correct_until_converged(
            rows, "y", _with_lateral_displacement, materialise, route
        )
    recordings_with_overlaps = _find_overlaps(
        _select_valid_boxes(rows.filter("near"))
    ).select(*RECORDING_KEY)
    invalid_recordings = materialise(
        recordings_with_overlaps.union(
            rows.filter("swerves").select(*RECORDING_KEY)
        ).distinct()
    )
    invalid_count = invalid_recordings.count()
    if invalid_count == 0:
        return rows
    valid_rows = lookup_join(
        rows, invalid_recordings, RECORDING_KEY, "left_anti", invalid_count
    )
    rows_to_correct = materialise(
        lookup_join(rows, invalid_recordings, RECORDING_KEY, "left_semi", invalid_count)
    )
    return valid_rows.unionByName(
        _correct_until_converged(
            rows_to_correct,
            "y",
            _with_lateral_displacement,
            lambda corrected: materialise(_flag_overlap_candidates(corrected)),
            route,
        )
    )


def resolve_overlaps(
    frames: DataFrame, route: PartitionStrategy = PartitionStrategy(fits=False)
) -> DataFrame:
    """Separate overlapping boxes, first longitudinally within each lane and then laterally.

    Between two rows marked ``after_break``, no acceleration exceeds ``MAX_ACCELERATION``.
    """
    rows = route.handed_on(frames).withColumns(
        {"near": lit(True), "swerves": lit(True)}
    )
    x_corrected = _correct_until_converged(
        rows, "x", _with_longitudinal_displacement, route.handed_on, route
    )
    return _correct_lateral_positions(x_corrected, route).select(*frames.columns)
