"""Two-second forecasts of critical TTC, lane changes and position.

A prediction is made for every row with a complete two-second horizon, so it can be evaluated
against the actual outcome. Features use only the current and earlier frames and are clipped to
physically plausible ranges.
"""

import sys

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    first,
    lead,
    least,
    lit,
    log,
    signum,
    when,
)

from gapwatch.functions.motion import closing_speed, direction, is_critical, speed
from gapwatch.functions.numeric import clamp, median_of_three
from gapwatch.models.cross_fit import fold, predict_value, predict_probability
from gapwatch.operators.frames import (
    with_track_window_columns,
    lead_frame_gap,
    lag_within_frames,
    track_window,
)
from gapwatch.schemas import FRAMES_PER_SECOND, VEHICLE_FRAME_KEY
from gapwatch.sources.dataset import load_frames
from gapwatch.sources.scratch import materialise

HORIZON_S = 2
HORIZON_FRAMES = HORIZON_S * FRAMES_PER_SECOND
LOOKBACK_FRAMES = 3 * FRAMES_PER_SECOND
# Beyond this gap in metres, a leader has the same effect as no leader.
FREE_FLOW_GAP_M = 150.0
# A velocity that deviates from the recent median by more than this is a tracking error.
VELOCITY_SPIKE_THRESHOLD = 3.0

FOLLOWING_COLUMNS = [
    "x_velocity",
    "x_acceleration",
    "dhw",
    "preceding_x_velocity",
    "preceding_id",
]


def _lookback_window(frames: int) -> WindowSpec:
    return track_window().rangeBetween(1 - frames, 0)


def _horizon_window() -> WindowSpec:
    return track_window().rowsBetween(1, HORIZON_FRAMES)


def _build_examples(
    frames: DataFrame, features: dict[str, Column], extra_columns: dict[str, Column]
) -> DataFrame:
    """Compute features and extra columns for rows whose vehicle is tracked for the full horizon."""
    columns = {
        name: feature.cast("double") for name, feature in features.items()
    } | extra_columns
    is_complete = lead_frame_gap(HORIZON_FRAMES) == HORIZON_FRAMES
    return (
        with_track_window_columns(
            frames,
            {**columns, "is_complete": is_complete},
            before=LOOKBACK_FRAMES,
            after=HORIZON_FRAMES,
        )
        .filter("is_complete")
        .select(*VEHICLE_FRAME_KEY, fold(), *columns)
    )


def _car_following_features() -> dict[str, Column]:
    """Return features describing the relative motion of a vehicle and its leader."""
    has_leader = (col("preceding_id") != 0) & (col("dhw") > 0)
    gap = when(has_leader, clamp("dhw", 1.0, FREE_FLOW_GAP_M)).otherwise(
        FREE_FLOW_GAP_M
    )
    closing_rate = when(has_leader, clamp(closing_speed(), -15.0, 15.0)).otherwise(0.0)
    leader_speed = F.abs("preceding_x_velocity")
    leader_acceleration = when(
        has_leader & (lag_within_frames("preceding_id") == col("preceding_id")),
        clamp(
            (leader_speed - lag_within_frames(leader_speed)) * FRAMES_PER_SECOND,
            -8.0,
            4.0,
        ),
    ).otherwise(0.0)
    return {
        "has_leader": has_leader,
        "speed": clamp(speed(), 0.0, 45.0),
        "acceleration": clamp(col("x_acceleration") * direction(), -8.0, 4.0),
        "leader_acceleration": leader_acceleration,
        "log_gap": log(gap),
        "closing": closing_rate,
        "inverse_thw": clamp(speed() / gap, 0.0, 3.0),
        "inverse_ttc": clamp(closing_rate / gap, -0.4, 0.4),
        "urgency": clamp(closing_rate / gap, 0.0, 0.4),
        "coming_urgency": clamp(
            (closing_rate - HORIZON_S * leader_acceleration) / gap, -0.5, 1.0
        ),
    }


def warn_early(frames: DataFrame) -> DataFrame:
    """Predict the probability of a critical TTC within the horizon for each non-critical row."""
    lateral_speed = clamp(F.abs(avg("y_velocity").over(_lookback_window(3))), 0.0, 2.0)
    features = {**_car_following_features(), "lateral_speed": lateral_speed}
    critical_flags = {
        "critical": is_critical(),
        "turns_critical": F.max(is_critical()).over(_horizon_window()),
    }
    examples = materialise(
        _build_examples(frames, features, critical_flags).filter(~col("critical"))
    )
    score = predict_probability(
        examples, list(features), "turns_critical", penalty=0.01
    )
    return examples.select(
        *VEHICLE_FRAME_KEY, "fold", "turns_critical", score.alias("score")
    )


def predict_lane_changes(frames: DataFrame) -> DataFrame:
    """Predict the probability of a lane change within the horizon for each row."""
    drift = avg("y_velocity").over(_lookback_window(3))
    drift_sign = signum(drift)
    lateral_speed = clamp(F.abs("y_velocity"), 0.0, 2.0)
    # Lateral motion just after crossing a lane marking ends a lane change rather than starting one.
    in_same_lane = (
        first("lane_id").over(_lookback_window(LOOKBACK_FRAMES)) == col("lane_id")
    ).cast("double")
    features = {
        "lateral_speed": lateral_speed,
        "drift_speed": clamp(F.abs(drift), 0.0, 2.0),
        "steering": clamp(F.abs("y_acceleration"), 0.0, 2.0),
        "steering_outward": clamp(drift_sign * col("y_acceleration"), -2.0, 2.0),
        "steady_steering": clamp(
            drift_sign * avg("y_acceleration").over(_lookback_window(3)), -2.0, 2.0
        ),
        "drifted": clamp(
            drift_sign
            * (col("y") - first("y").over(_lookback_window(LOOKBACK_FRAMES))),
            -2.0,
            4.0,
        ),
        "settled": in_same_lane,
        "leaving_speed": in_same_lane * lateral_speed,
    }
    lane = col("lane_id")
    changes_lane = (F.min(lane).over(_horizon_window()) != lane) | (
        F.max(lane).over(_horizon_window()) != lane
    )
    examples = materialise(
        _build_examples(frames, features, {"changes_lane": changes_lane})
    )
    score = predict_probability(examples, list(features), "changes_lane", penalty=0.001)
    return examples.select(
        *VEHICLE_FRAME_KEY, "fold", "changes_lane", score.alias("score")
    )


def forecast_positions(frames: DataFrame) -> DataFrame:
    """Return the actual, constant-velocity baseline and predicted x at the horizon for each row.

    The model is fitted to the residual distance after extrapolating the despiked velocity.
    """
    velocity = col("x_velocity")
    median_velocity = median_of_three(
        first(velocity).over(_lookback_window(3)),
        first(velocity).over(_lookback_window(2)),
        velocity,
    )
    despiked = when(
        F.abs(velocity - median_velocity) > VELOCITY_SPIKE_THRESHOLD, median_velocity
    ).otherwise(velocity)
    features = _car_following_features()
    features |= {
        "braking": least(features["acceleration"], lit(0.0)),
        "recent_acceleration": avg(features["acceleration"]).over(_lookback_window(3)),
        "lasting_acceleration": avg(features["acceleration"]).over(_lookback_window(6)),
    }
    positions = {
        "direction": direction(),
        "actual_x": lead("x", HORIZON_FRAMES).over(track_window()),
        "baseline_x": col("x") + HORIZON_S * velocity,
        "coasting_x": col("x") + HORIZON_S * despiked,
    }
    residual = clamp(
        col("direction") * (col("actual_x") - col("coasting_x")), -15.0, 15.0
    )
    examples = materialise(
        _build_examples(frames, features, positions).withColumn("gain", residual)
    )
    predicted_residual = predict_value(examples, list(features), "gain", penalty=1e-4)
    predicted_x = coalesce(
        col("coasting_x") + col("direction") * predicted_residual, "baseline_x"
    )
    finite_x = clamp(predicted_x, -sys.float_info.max, sys.float_info.max)
    return examples.select(
        *VEHICLE_FRAME_KEY,
        "fold",
        "actual_x",
        "baseline_x",
        finite_x.alias("predicted_x")
    )


def ttc_early_warning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict whether a currently safe vehicle will reach a critical TTC within two seconds."""
    return warn_early(
        load_frames(spark, data_dir, *FOLLOWING_COLUMNS, "y_velocity", "ttc")
    )


def lane_change_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict from a vehicle's motion history whether it will change lane within two seconds."""
    columns = ["y", "y_velocity", "y_acceleration", "lane_id"]
    return predict_lane_changes(load_frames(spark, data_dir, *columns))


def position_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast vehicle positions two seconds ahead, improving on a constant-velocity baseline."""
    return forecast_positions(load_frames(spark, data_dir, "x", *FOLLOWING_COLUMNS))
