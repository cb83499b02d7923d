"""Data quality checks for track errors that pass type validation but would distort risk scores."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    isnan,
    lit,
    nullifzero,
    stddev_pop,
    struct,
    try_subtract,
    when,
    zeroifnull,
)

from gapwatch.functions.motion import has_finite_measurements
from gapwatch.functions.numeric import all_of, exceeds, is_finite
from gapwatch.functions.risk import DEFAULT_TOLERANCE, risk_ratio
from gapwatch.operators.frames import with_track_window_columns, lag_within_frames
from gapwatch.operators.joins import lookup_join
from gapwatch.operators.totals import aggregate_to_rows
from gapwatch.plans.summary import summarise
from gapwatch.schemas import (
    MEASUREMENT_COLUMNS,
    NEIGHBOUR_COLUMNS,
    SCENE_KEY,
    VEHICLE_FRAME_KEY,
    SUMMARY_SCHEMA,
    TRACK_SCHEMA,
    VEHICLE_KEY,
)
from gapwatch.sources.dataset import load, load_frames
from gapwatch.sources.scratch import materialise

SAME_LANE_NEIGHBOURS = ["preceding_id", "following_id"]
LINK_STATUSES = ["self_links", "dangling", "wrong_lane", "sound"]
# Floating-point means may differ by this much depending on summation order.
SUMMATION_TOLERANCE = 1e-9


def _count_vehicle_quality_issues(tracks: DataFrame) -> DataFrame:
    """Count quality issues per vehicle, aggregating first by distinct reading, then by frame."""
    row_count = col("count")
    frames = (
        tracks.groupBy("recording_id", *TRACK_SCHEMA.names)
        .count()
        .groupBy(*VEHICLE_FRAME_KEY)
        .agg(
            F.sum(row_count).alias("rows"),
            count("*").alias("versions"),
            F.sum(when(has_finite_measurements(), 0).otherwise(row_count)).alias(
                "nonfinite"
            ),
        )
    )
    return (
        with_track_window_columns(
            frames, {"starts_run": lag_within_frames("frame").isNull()}, before=1
        )
        .groupBy(*VEHICLE_KEY)
        .agg(
            F.sum("rows").alias("total_rows"),
            lit(1).alias("vehicles"),
            F.sum(col("rows") - 1).alias("surplus_rows"),
            count_if(col("versions") > 1).alias("conflicting_frames"),
            F.sum("nonfinite").alias("nonfinite_rows"),
            (count_if("starts_run") - 1).alias("frame_gaps"),
        )
    )


def assess_recording_quality(tracks: DataFrame, recordings: DataFrame) -> DataFrame:
    """Count duplicates, conflicting frames, non-finite rows, gaps and reused ids per recording."""
    vehicles = materialise(_count_vehicle_quality_issues(tracks))
    totals = [
        F.sum(name).alias(name) for name in vehicles.columns if name not in VEHICLE_KEY
    ]
    # Count the ids unique to each recording to avoid a skewed join on widely reused ids.
    exclusive_id_counts = (
        vehicles.groupBy("id")
        .agg(
            F.min("recording_id").alias("recording_id"), count("*").alias("recordings")
        )
        .filter(col("recordings") == 1)
        .groupBy("recording_id")
        .agg(count("*").alias("own_ids"))
    )
    catalogue = recordings.select("recording_id", lit(True).alias("catalogued"))
    return (
        vehicles.groupBy("recording_id")
        .agg(*totals)
        .join(exclusive_id_counts, "recording_id", "left")
        .withColumn("shared_ids", col("vehicles") - zeroifnull("own_ids"))
        .drop("own_ids")
        .join(catalogue, "recording_id", "left")
        .fillna(False, "catalogued")
    )


def profile_measurements(tracks: DataFrame) -> DataFrame:
    """Compute NaN, infinite and zero counts and finite-value statistics per measurement column."""

    def profile_column(name: str) -> dict[str, Column]:
        value = col(name)
        finite_value = when(is_finite(value), value)
        nan_count = count_if(isnan(value))
        return {
            "column_name": lit(name),
            "nan_count": nan_count,
            "infinite_count": count("*") - nan_count - count(finite_value),
            "finite_count": count(finite_value),
            "zero_count": count_if(value == 0),
            "min_value": F.min(finite_value),
            "max_value": F.max(finite_value),
            "mean_value": avg(finite_value),
            "std_value": stddev_pop(finite_value),
        }

    return aggregate_to_rows(tracks, map(profile_column, MEASUREMENT_COLUMNS))


def audit_links(frames: DataFrame) -> DataFrame:
    """Count neighbour links by validation status for each recording and neighbour column.

    Preceding and following vehicles must be in the same lane, the other six in an adjacent lane.
    """
    cleaned = frames.withColumns({name: nullifzero(name) for name in NEIGHBOUR_COLUMNS})
    links = cleaned.unpivot(
        [*VEHICLE_FRAME_KEY, "lane_id"], NEIGHBOUR_COLUMNS, "link_column", "target"
    )
    targets = frames.select(
        *SCENE_KEY, col("id").alias("target"), col("lane_id").alias("target_lane")
    )
    lane_offset = try_subtract("lane_id", "target_lane")
    expected_offset = when(col("link_column").isin(SAME_LANE_NEIGHBOURS), 0).otherwise(
        1
    )
    link_status = (
        when(col("target") == col("id"), "self_links")
        .when(col("target_lane").isNull(), "dangling")
        .when(lane_offset.isin(expected_offset, -expected_offset), "sound")
        .otherwise("wrong_lane")
    )
    return (
        links.filter(col("target").isNotNull())
        .join(targets, [*SCENE_KEY, "target"], "left")
        .groupBy("recording_id", "link_column")
        .agg(
            count("*").alias("links"),
            *(
                count_if(link_status == status).alias(status)
                for status in LINK_STATUSES
            ),
        )
    )


def find_stale_summaries(
    stored: DataFrame, tracks: DataFrame, tolerance: float
) -> DataFrame:
    """Find ids with a ``missing`` or ``outdated`` summary, with stored and current alert flags.

    An id is up to date if all of its stored rows match the metrics recomputed from its tracks.
    """

    def matches_current(name: str) -> Column:
        old, new = col(name), col(f"now.{name}")
        return old.eqNullSafe(new) | (F.abs(old - new) <= SUMMATION_TOLERANCE)

    metrics = SUMMARY_SCHEMA.names[1:]
    alert_flag = exceeds(risk_ratio(), tolerance)
    current = materialise(
        summarise(tracks).select(
            "id", struct(*metrics).alias("now"), alert_flag.alias("alerts_now")
        )
    )
    comparison = (
        lookup_join(stored, current, ["id"])
        .groupBy("id")
        .agg(
            count("*").alias("stored_rows"),
            count_if(all_of(map(matches_current, metrics))).alias("right_rows"),
            bool_or(alert_flag).alias("alerts_as_stored"),
        )
    )
    stale_reason = when(col("stored_rows").isNull(), "missing").when(
        col("right_rows") < col("stored_rows"), "outdated"
    )
    return (
        current.join(comparison, "id", "left")
        .select("id", stale_reason.alias("fault"), "alerts_as_stored", "alerts_now")
        .dropna(subset="fault")
        .fillna(False)
    )


def recording_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicates, conflicts, non-finite values, frame gaps and reused ids per recording."""
    return assess_recording_quality(
        load(spark, data_dir, "tracks"), load(spark, data_dir, "recordings")
    )


def track_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every measurement column in the tracks to detect sensor faults."""
    return profile_measurements(load(spark, data_dir, "tracks"))


def neighbour_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that referenced neighbours exist in the same frame and in the expected lane."""
    return audit_links(load_frames(spark, data_dir, *NEIGHBOUR_COLUMNS, "lane_id"))


def stale_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ids whose stored summary no longer matches their tracks, and the effect on alerts."""
    stored = load(spark, data_dir, "stored_summaries")
    tracks = load(spark, data_dir, "tracks")
    return find_stale_summaries(stored, tracks, DEFAULT_TOLERANCE)
