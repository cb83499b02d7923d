"""Read and write CSV files as raw lines, including headers.

An input is either a plain file, or a ``file_name=<name>`` partition directory that holds its
content as one or more part files. For plain files, a leading byte-order mark (BOM) and carriage
returns at the end of each line are stripped. The partitioned layout lets many tasks write one very
large file, and preserves every line exactly, regardless of where the part files are split.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    floor,
    lit,
    ltrim,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    replace,
    rtrim,
    url_decode,
    when,
)

from gapwatch.operators.joins import lookup_join
from gapwatch.settings import max_group_rows
from gapwatch.sources.file_streams import file_stream_reader
from gapwatch.sources.scratch import materialise
from gapwatch.sources.storage import StoragePath

_TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": True}
# Spark strips a BOM from the start of each part file, so lines starting with one are escaped.
_ESCAPE, _MARK = "\x1b", "\ufeff"


def _percent_decode(text: Column) -> Column:
    return url_decode(replace(text, lit("+"), lit("%2B")))


def _file_name_and_line_columns() -> list[Column]:
    partition = regexp_extract("_metadata.file_path", r"/file_name=([^/]+)/[^/]+$", 1)
    # The directory name is percent-encoded twice: as a partition value and as part of a URI.
    name = when(partition != "", _percent_decode(partition)).otherwise(
        col("_metadata.file_name")
    )
    value = col("value")
    line = (
        when(
            ~col("_metadata.file_path").contains("/file_name="), rtrim(value, lit("\r"))
        )
        .when(
            value.startswith(_ESCAPE),
            regexp_replace(value, f"^.(?={_ESCAPE}*{_MARK})", ""),
        )
        .otherwise(value)
    )
    return [_percent_decode(name).alias("file_name"), line.alias("line")]


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read ``file_name`` and ``line`` for every line of a file, directory or glob pattern."""
    return spark.read.text(path, **_TEXT_OPTIONS).select(*_file_name_and_line_columns())


def stream_lines(spark: SparkSession, path: str) -> DataFrame:
    """Stream ``file_name`` and ``line`` from a landing directory. Files must appear atomically."""
    StoragePath(spark, path).make_folder()
    return (
        file_stream_reader(spark)
        .text(path, **_TEXT_OPTIONS)
        .select(*_file_name_and_line_columns())
    )


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read ``file_name``, 1-based ``line_no`` and ``line``, without sorting or shuffling the lines.

    Each task numbers its own input split; computing the offsets takes only one row per split.
    """
    lines = materialise(
        spark.read.text(path, **_TEXT_OPTIONS).select(
            *_file_name_and_line_columns(),
            "_metadata.file_path",
            "_metadata.file_block_start",
            monotonically_increasing_id().alias("serial"),
        )
    )
    split_keys = ["file_path", "file_block_start"]
    cumulative_lines = F.sum("size").over(
        Window.partitionBy("file_name").orderBy(*split_keys)
    )
    offsets = (
        lines.groupBy("file_name", *split_keys)
        .agg(count("*").alias("size"), F.max("serial").alias("last_serial"))
        .select(*split_keys, (cumulative_lines - col("last_serial")).alias("shift"))
    )
    return lookup_join(lines, materialise(offsets), split_keys).select(
        "file_name", (col("serial") + col("shift")).alias("line_no"), "line"
    )


def write_files(lines: DataFrame, output_dir: str) -> None:
    """Rebuild files from numbered lines in ``output_dir``, keeping any existing files."""
    chunk_index = floor(col("line_no") / max_group_rows(lines.sparkSession))
    needs_escape = ltrim("line", lit(_ESCAPE)).startswith(_MARK)
    escaped = when(needs_escape, concat(lit(_ESCAPE), "line")).otherwise(col("line"))
    (
        lines.repartitionByRange("file_name", chunk_index)
        .sortWithinPartitions("file_name", "line_no")
        .select("file_name", escaped)
        .write.mode("append")
        .partitionBy("file_name")
        .text(output_dir)
    )
