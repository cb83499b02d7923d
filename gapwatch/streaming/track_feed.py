"""Streaming jobs on the live feed, a landing directory for Parquet files of loaded track rows.

Results are independent of row order and micro-batch boundaries.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    greatest,
    struct,
    try_subtract,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from gapwatch.functions.clock import frame_timestamp, seconds_between
from gapwatch.functions.motion import is_critical, speed
from gapwatch.functions.numeric import is_finite, weighted_mean
from gapwatch.operators.frames import with_track_window_columns, track_window
from gapwatch.operators.joins import lookup_join
from gapwatch.plans.scoring import compute_vehicle_risks
from gapwatch.schemas import (
    DOUBLE,
    FRAMES_PER_SECOND,
    LOADED_TRACK_SCHEMA,
    LONG,
    RECORDING_SCHEMA,
    VEHICLE_FRAME_KEY,
    TIMESTAMP,
    VEHICLE_KEY,
    schema,
)
from gapwatch.sources.dataset import table_path
from gapwatch.sources.file_streams import file_stream_reader
from gapwatch.sources.replay import replay_tracks
from gapwatch.sources.scratch import materialise, scratch_path
from gapwatch.sources.storage import StoragePath
from gapwatch.sources.tables import MergeTable, day_bucket, read_table, recording_bucket
from gapwatch.streaming.runner import start_foreach_batch

WARNING_FRAMES = FRAMES_PER_SECOND
MAX_LOAD_DELAY_S = 600

READING = schema(
    recording_id=LONG, id=LONG, x_velocity=DOUBLE, x_acceleration=DOUBLE, ttc=DOUBLE
)
LIVE_RISK = schema(
    recording_id=LONG,
    id=LONG,
    readings=LONG,
    average_velocity=DOUBLE,
    min_ttc=DOUBLE,
    risk=DOUBLE,
)
CRITICAL_FRAME = schema(recording_id=LONG, id=LONG, frame=LONG, loaded_at=TIMESTAMP)
WARNING = schema(recording_id=LONG, id=LONG, warned_at=TIMESTAMP, start_frame=LONG)
LANE_SPEED = schema(
    site_id=LONG,
    lane_id=LONG,
    window_start=TIMESTAMP,
    readings=LONG,
    mean_speed=DOUBLE,
    critical_readings=LONG,
)


def read_feed(spark: SparkSession, feed_path: str) -> DataFrame:
    """Read track rows from the landing directory as a stream."""
    StoragePath(spark, feed_path).make_folder()
    return file_stream_reader(spark).schema(LOADED_TRACK_SCHEMA).parquet(feed_path)


def start_live_risk(
    spark: SparkSession,
    feed_path: str,
    risks_name: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert each vehicle's summary and risk as rows arrive, matching the batch job's output.

    A new row shifts the quartiles and can change which earlier rows are outliers, so the full
    history is needed. Readings are logged in the checkpoint directory rather than Spark's state
    store, where a single high-volume vehicle would overload one task.
    """
    risk_table = MergeTable(spark, risks_name, LIVE_RISK, recording_bucket())
    reading_log = MergeTable(
        spark, f"{checkpoint}/readings", READING, recording_bucket()
    )
    risk_table.create()

    def process_batch(batch: DataFrame, change_id: str) -> None:
        reading_log.append(batch, change_id)
        changed_keys = materialise(batch.select(*VEHICLE_KEY).distinct())
        history = lookup_join(
            reading_log.read_near(changed_keys), changed_keys, VEHICLE_KEY, "left_semi"
        )
        risk_table.upsert(
            changed_keys,
            compute_vehicle_risks(history, count("*").alias("readings")),
            change_id,
        )

    readings = read_feed(spark, feed_path).select(*READING.names)
    return start_foreach_batch(readings, process_batch, checkpoint, interval)


def find_critical_runs(critical_rows: DataFrame) -> DataFrame:
    """Each full second of critical frames, with the time at which its last piece was loaded."""
    frames = critical_rows.groupBy(*VEHICLE_FRAME_KEY).agg(
        F.min("loaded_at").alias("since")
    )
    run_window = track_window().rangeBetween(0, WARNING_FRAMES - 1)
    window_columns = {
        "length": count("*").over(run_window),
        "warned_at": F.max("since").over(run_window),
    }
    return (
        with_track_window_columns(frames, window_columns, after=WARNING_FRAMES - 1)
        .filter(col("length") == WARNING_FRAMES)
        .select(*VEHICLE_KEY, "warned_at", col("frame").alias("start_frame"))
    )


def start_warnings(
    spark: SparkSession,
    feed_path: str,
    warnings_name: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Emit one warning per vehicle once it has a full second of consecutive critical frames.

    Critical frames are logged in the checkpoint directory, so arbitrarily late data can complete a run.
    """
    warning_table = MergeTable(spark, warnings_name, WARNING, recording_bucket())
    frame_log = MergeTable(
        spark, f"{checkpoint}/critical_frames", CRITICAL_FRAME, recording_bucket()
    )
    warning_table.create()

    def keep_earliest_warning(stored: DataFrame, frame_ranges: DataFrame) -> DataFrame:
        distance_to_range = greatest(
            try_subtract("first", "frame"), try_subtract("frame", "last")
        )
        history = lookup_join(
            frame_log.read_near(frame_ranges), frame_ranges, VEHICLE_KEY
        )
        candidate_frames = history.filter(distance_to_range < WARNING_FRAMES)
        return (
            stored.unionByName(find_critical_runs(candidate_frames))
            .groupBy(*VEHICLE_KEY)
            .agg(F.min(struct("warned_at", "start_frame")).alias("earliest"))
            .select(*VEHICLE_KEY, "earliest.*")
        )

    def process_batch(batch: DataFrame, change_id: str) -> None:
        frame_log.append(batch, change_id)
        bounds = F.min("frame").alias("first"), F.max("frame").alias("last")
        warning_table.merge(
            materialise(batch.groupBy(*VEHICLE_KEY).agg(*bounds)),
            keep_earliest_warning,
            change_id,
        )

    critical_frames = (
        read_feed(spark, feed_path).filter(is_critical()).select(*CRITICAL_FRAME.names)
    )
    return start_foreach_batch(critical_frames, process_batch, checkpoint, interval)


def aggregate_lane_speeds(
    tracks: DataFrame, recordings: DataFrame, recording_count: int | None = None
) -> DataFrame:
    """Aggregate on-time rows by site and lane over 60-second windows that slide every 30 seconds.

    ``recording_count`` is the row count of ``recordings``, if already known.
    """
    metadata = recordings.select("recording_id", "site_id", "started_at").dropna()
    return (
        lookup_join(
            tracks.filter(is_finite("x_velocity")),
            metadata,
            ["recording_id"],
            size=recording_count,
        )
        .withColumn("seen_at", frame_timestamp())
        .filter(seconds_between("seen_at", "loaded_at") <= MAX_LOAD_DELAY_S)
        .groupBy("site_id", "lane_id", window("seen_at", "60 seconds", "30 seconds"))
        .agg(
            count("*").alias("readings"),
            avg(speed()).alias("mean_speed"),
            count_if(is_critical()).alias("critical_readings"),
        )
        .withColumn("window_start", col("window.start"))
        .select(*LANE_SPEED.names)
    )


def _merge_lane_speeds(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    return (
        stored.unionByName(arrived)
        .groupBy("site_id", "lane_id", "window_start")
        .agg(
            F.sum("readings").alias("readings"),
            weighted_mean("mean_speed", "readings").alias("mean_speed"),
            F.sum("critical_readings").alias("critical_readings"),
        )
    )


def start_traffic_board(
    spark: SparkSession,
    feed_path: str,
    recordings_name: str,
    board_name: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain mean speed and critical reading counts per site and lane in one-minute sliding windows.

    Each batch's partial aggregates are merged into the table exactly once. There is deliberately no
    watermark: one recording with a wrong start time would close the windows for all sites.
    """
    board_table = MergeTable(spark, board_name, LANE_SPEED, day_bucket("window_start"))
    board_table.create()
    recordings = read_table(spark, recordings_name, RECORDING_SCHEMA)
    recording_count = recordings.count()

    def process_batch(batch: DataFrame, change_id: str) -> None:
        board_table.merge(
            materialise(aggregate_lane_speeds(batch, recordings, recording_count)),
            _merge_lane_speeds,
            change_id,
        )

    columns = ["recording_id", "frame", "lane_id", "x_velocity", "ttc", "loaded_at"]
    return start_foreach_batch(
        read_feed(spark, feed_path).select(*columns),
        process_batch,
        checkpoint,
        interval,
    )


def stream_vehicle_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the track feed and return each vehicle's incrementally updated summary and risk."""
    risks_path = scratch_path(spark)
    replay_tracks(spark, data_dir, start_live_risk, risks_path)
    return read_table(spark, risks_path, LIVE_RISK)


def stream_low_ttc_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one warning per vehicle whose time to collision was under three seconds for a full second."""
    warnings_path = scratch_path(spark)
    replay_tracks(spark, data_dir, start_warnings, warnings_path)
    return read_table(spark, warnings_path, WARNING)


def stream_site_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean speed and critical reading counts per site and lane in one-minute sliding windows."""
    board_path = scratch_path(spark)
    replay_tracks(
        spark,
        data_dir,
        start_traffic_board,
        table_path(data_dir, "recordings"),
        board_path,
    )
    return read_table(spark, board_path, LANE_SPEED)
