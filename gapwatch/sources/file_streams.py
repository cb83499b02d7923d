"""Shared reader configuration for all streaming file sources."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

from gapwatch.settings import batch_size


def file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a stream reader for all new files regardless of age, with the configured batch size."""
    # By default, Spark skips files modified more than a week before the latest file.
    reader = spark.readStream.option("maxFileAge", "365000d")
    max_files = files_per_batch or batch_size(spark)
    return reader.option("maxFilesPerTrigger", max_files) if max_files else reader
