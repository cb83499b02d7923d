"""Size limits read from the Spark session config. They affect execution strategy, never results."""

from pyspark.sql import SparkSession

MAX_GROUP_ROWS = "spark.gapwatch.maxGroupRows"
MAX_BROADCAST_ROWS = "spark.gapwatch.maxBroadcastRows"
RANGES_PER_PARTITION = "spark.gapwatch.rangesPerFolder"
BATCH_SIZE = "spark.gapwatch.batchSize"


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, for shuffles that AQE must not coalesce."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def max_group_rows(spark: SparkSession) -> int:
    """Return the row limit for sorting a group in one task. Larger groups span multiple tasks."""
    return int(spark.conf.get(MAX_GROUP_ROWS, "50000"))


def max_broadcast_rows(spark: SparkSession) -> int:
    """Return the row limit for broadcasting a narrow lookup table."""
    return int(spark.conf.get(MAX_BROADCAST_ROWS, "500000"))


def ranges_per_partition(spark: SparkSession) -> int:
    """Return the key range count per partition of a new upsert table; fewer cut upsert cost."""
    return int(spark.conf.get(RANGES_PER_PARTITION, "1"))


def batch_size(spark: SparkSession) -> int | None:
    """Return the maximum number of files or Kafka records per micro-batch, or None if unlimited."""
    return int(spark.conf.get(BATCH_SIZE, "0")) or None
