"""Ingest trajectory CSV files into tables, quarantine rejected lines and export tracks."""

from pyspark.sql import DataFrame, SparkSession

from gapwatch.functions.csv_lines import get_rejected_lines, parse_valid_tracks
from gapwatch.plans.summary import summarise, summary_table
from gapwatch.schemas import INT, LONG, STRING, TRACK_SCHEMA, schema
from gapwatch.sources.dataset import load
from gapwatch.sources.scratch import scratch_path, scratch_scope
from gapwatch.sources.tables import JsonFolder, Table
from gapwatch.sources.text_files import read_lines, write_files

QUARANTINED_LINE_SCHEMA = schema(
    file_name=STRING, line_no=LONG, line=STRING, reason=STRING, bad_field=INT
)


def ingest(spark: SparkSession, input_path: str, tracks_name: str) -> Table:
    """Overwrite the tracks table with the valid lines of CSV files. No shuffle is needed."""
    tracks = Table(spark, tracks_name, TRACK_SCHEMA)
    tracks.replace(parse_valid_tracks(read_lines(spark, input_path)))
    return tracks


def reload_tables(
    spark: SparkSession, input_path: str, tracks: Table, summaries: Table
) -> None:
    """Overwrite ``tracks`` from CSV files, then rebuild ``summaries`` from it.

    The files are parsed only once: the summaries read just four columns of the stored tracks.
    """
    tracks.replace(parse_valid_tracks(read_lines(spark, input_path)))
    summaries.replace(summarise(tracks.read()))


def ingest_and_summarise(
    spark: SparkSession, input_path: str, tracks_name: str, summary_name: str
) -> Table:
    """Run the batch job: overwrite the tracks table from CSV files, then rebuild the summaries.

    Each table keeps its old rows until the new ones are ready. Both depend only on the input,
    so the job is idempotent and can be rerun after a partial failure.
    """
    summaries = summary_table(spark, summary_name)
    with scratch_scope(spark):
        reload_tables(
            spark, input_path, Table(spark, tracks_name, TRACK_SCHEMA), summaries
        )
    return summaries


def quarantine(lines: DataFrame, quarantine_name: str) -> Table:
    """Overwrite the quarantine table with the rejected lines and their line numbers."""
    table = Table(lines.sparkSession, quarantine_name, QUARANTINED_LINE_SCHEMA)
    table.replace(get_rejected_lines(lines))
    return table


def export_json(tracks: DataFrame, folder: str, compression: str | None = None) -> None:
    """Export the 25 track fields losslessly as JSON Lines, overwriting any previous export.

    The previous export stays readable until the new one is fully written. Field names make up
    most of each line, so set ``compression`` (e.g. gzip) for large exports.
    """
    JsonFolder(tracks.sparkSession, folder, TRACK_SCHEMA, compression).replace(tracks)


def read_json_export(spark: SparkSession, folder: str) -> DataFrame:
    """Read a JSON export, failing on any line that does not match the track schema."""
    return spark.read.schema(TRACK_SCHEMA).option("mode", "FAILFAST").json(folder)


def restore_csv_files(spark: SparkSession, data_dir: str) -> str:
    """Recreate the source CSV files from a dataset's pending lines and return their directory."""
    csv_dir = scratch_path(spark)
    write_files(load(spark, data_dir, "track_lines"), csv_dir)
    return csv_dir


def ingest_tracks_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the pending CSV files into a typed tracks table, dropping headers and invalid lines."""
    return ingest(spark, restore_csv_files(spark, data_dir), scratch_path(spark)).read()


def ingest_and_summarise_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch job on the pending CSV files and return the resulting summary table."""
    input_path = restore_csv_files(spark, data_dir)
    output_dir = scratch_path(spark)
    return ingest_and_summarise(
        spark, input_path, f"{output_dir}/tracks", f"{output_dir}/summaries"
    ).read()


def quarantine_track_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine each rejected line with its file name, line number and rejection reason."""
    return quarantine(load(spark, data_dir, "track_lines"), scratch_path(spark)).read()


def export_tracks_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the tracks as gzipped JSON Lines and read the export back."""
    export_dir = scratch_path(spark)
    export_json(load(spark, data_dir, "tracks"), export_dir, compression="gzip")
    return read_json_export(spark, export_dir)
