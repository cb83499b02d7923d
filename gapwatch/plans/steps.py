"""Individual pipeline steps from CSV lines to alerts, for tracing where a vehicle was dropped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if, isnan

from gapwatch.functions.csv_lines import parse_valid_tracks
from gapwatch.functions.json_messages import decode_messages, encode_messages
from gapwatch.functions.risk import DEFAULT_TOLERANCE, is_alert, risk_ratio
from gapwatch.plans.ingest import restore_csv_files
from gapwatch.plans.maintenance import store_summaries
from gapwatch.plans.scoring import select_alerts, score
from gapwatch.plans.summary import is_kept, compute_quartile_fences, summarise
from gapwatch.schemas import RISK_SCHEMA, SUMMARY_SCHEMA, TRACK_SCHEMA
from gapwatch.sources.dataset import load, table_path
from gapwatch.sources.scratch import scratch_path
from gapwatch.sources.tables import Table, read_table
from gapwatch.sources.text_files import read_numbered_lines


def _summaries_with_kept_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    kept_frames = count_if(is_kept()).alias("kept_frames")
    return summarise(load(spark, data_dir, "tracks"), ["id"], kept_frames)


def scan_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the pending CSV files as numbered lines, including headers."""
    return read_numbered_lines(spark, restore_csv_files(spark, data_dir))


def drop_malformed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid lines into typed rows, keeping the source file name and line number."""
    valid_tracks = parse_valid_tracks(load(spark, data_dir, "track_lines"))
    return valid_tracks.select("file_name", "line_no", *TRACK_SCHEMA.names)


def project_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the 25 CSV columns from the loaded tracks."""
    return load(spark, data_dir, "tracks").select(*TRACK_SCHEMA.names)


def write_tracks_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the 25 track columns to a table with the declared schema and read it back."""
    table = Table(spark, scratch_path(spark), TRACK_SCHEMA)
    table.replace(project_tracks(spark, data_dir))
    return table.read()


def group_by_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the input rows and distinct recordings for each id's summary."""
    return (
        load(spark, data_dir, "tracks")
        .groupBy("id")
        .agg(
            count("*").alias("readings"),
            count_distinct("recording_id").alias("recordings"),
        )
    )


def ttc_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact first and third TTC quartiles per id."""
    return compute_quartile_fences(load(spark, data_dir, "tracks")).select(
        "id", "q1", "q3"
    )


def ttc_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the TTC interquartile range and outlier fences per id."""
    fences = compute_quartile_fences(load(spark, data_dir, "tracks"))
    return fences.select("id", "iqr", "lower_fence", "upper_fence")


def filter_negative_ttc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep track rows whose TTC is non-negative and not NaN. Negative TTC means a widening gap."""
    return project_tracks(spark, data_dir).filter((col("ttc") >= 0) & ~isnan("ttc"))


def kept_frame_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows per id that remain after outlier removal."""
    return _summaries_with_kept_frames(spark, data_dir).select("id", "kept_frames")


def kinematic_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the signed mean velocity and acceleration per id after outlier removal."""
    summaries = summarise(load(spark, data_dir, "tracks"))
    return summaries.select("id", "average_velocity", "average_acceleration")


def nonzero_ttc_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum and maximum non-zero TTC per id after outlier removal."""
    return summarise(load(spark, data_dir, "tracks")).select("id", "min_ttc", "max_ttc")


def empty_group_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the all-zero summaries of ids with no rows left after outlier removal."""
    summaries = _summaries_with_kept_frames(spark, data_dir)
    return summaries.filter(col("kept_frames") == 0).select(*SUMMARY_SCHEMA.names)


def write_summary_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the summary table from the loaded tracks and read it back."""
    return store_summaries(
        summarise(load(spark, data_dir, "tracks")), scratch_path(spark)
    ).read()


def scan_summary_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored summary table the same way the publisher does."""
    return read_table(spark, table_path(data_dir, "stored_summaries"), SUMMARY_SCHEMA)


def decode_json_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every message delivered on the summary topic. Undecodable fields become null."""
    decoded = decode_messages(load(spark, data_dir, "summary_messages"), SUMMARY_SCHEMA)
    return decoded.select("message_id", *SUMMARY_SCHEMA.names)


def filter_scorable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep stored summaries with a non-zero minimum or maximum TTC."""
    return scan_summary_table(spark, data_dir).filter("max_ttc != 0 OR min_ttc != 0")


def risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the risk ratio of each stored summary, or null where it is undefined."""
    return scan_summary_table(spark, data_dir).select("id", risk_ratio().alias("risk"))


def project_risk_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the stored summaries to produce risk events."""
    return score(scan_summary_table(spark, data_dir))


def absolute_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the absolute mean velocity reported for each scored summary."""
    return project_risk_event(spark, data_dir).select("id", "average_velocity")


def encode_json_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the risk events as JSON payloads for the risk topic."""
    return encode_messages(project_risk_event(spark, data_dir), RISK_SCHEMA)


def filter_risk_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep risk events strictly above the default tolerance."""
    return project_risk_event(spark, data_dir).filter(is_alert(DEFAULT_TOLERANCE))


def project_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that publishing the stored summaries would add to the alerts table."""
    return select_alerts(project_risk_event(spark, data_dir), DEFAULT_TOLERANCE)
