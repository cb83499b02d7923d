"""Replay recorded tables through the streaming jobs, for backfills and test runs.

All rows are replayed unchanged in a few batches, oldest first. After each batch, the job resumes
from its checkpoint, processes the available data and stops. A job is any ``start_...`` function;
it receives the session and its input, then ``job_args``, then the checkpoint path.
"""

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, percentile_approx, unix_micros
from pyspark.sql.streaming import StreamingQuery

from gapwatch.operators.joins import lookup_join
from gapwatch.sources.dataset import load, table_path
from gapwatch.sources.scratch import materialise, scratch_path, scratch_scope
from gapwatch.sources.text_files import write_files
from gapwatch.sources.topics import FolderTopic

NUM_REPLAY_BATCHES = 2

StreamingJob = Callable[..., StreamingQuery]


def recorded_topic(data_dir: str, table: str) -> FolderTopic:
    """Return a topic that reads one of the dataset's message tables in place."""
    return FolderTopic(table_path(data_dir, table), must_exist=True)


def _time_range_filters(timestamps: DataFrame) -> Iterator[Column]:
    """Yield filters that split a timestamp column into consecutive ranges of similar row count."""
    micros = unix_micros(timestamps.columns[0])
    quantiles = [i / NUM_REPLAY_BATCHES for i in range(1, NUM_REPLAY_BATCHES)]
    boundaries = (
        timestamps.agg(percentile_approx(micros, quantiles, 100)).first()[0] or []
    )
    for start, end in pairwise([None, *sorted(set(boundaries)), None]):
        after_start = lit(True) if start is None else micros > start
        yield after_start if end is None else after_start & (micros <= end)


def _append_in_time_order(
    dfs_by_path: dict[str, DataFrame], time_column: str
) -> Iterator[None]:
    """Append each DataFrame to its path in time-ordered batches, yielding after each batch."""
    timestamps = reduce(
        DataFrame.union, (df.select(time_column) for df in dfs_by_path.values())
    )
    for time_filter in _time_range_filters(timestamps):
        for path, df in dfs_by_path.items():
            df.filter(time_filter).write.mode("append").parquet(path)
        yield


def replay_tracks(
    spark: SparkSession, data_dir: str, job: StreamingJob, *job_args: object
) -> None:
    """Replay a dataset's tracks through a job in load order."""
    with scratch_scope(spark):
        input_dir = scratch_path(spark)
        checkpoint = scratch_path(spark)
        for _ in _append_in_time_order(
            {input_dir: load(spark, data_dir, "tracks")}, "loaded_at"
        ):
            job(spark, input_dir, *job_args, checkpoint).awaitTermination()


def replay_topics(
    spark: SparkSession,
    data_dir: str,
    tables: list[str],
    job: StreamingJob,
    *job_args: object
) -> None:
    """Replay a dataset's message tables through a job in arrival order, one topic per table."""
    with scratch_scope(spark):
        messages_by_path = {
            scratch_path(spark): load(spark, data_dir, table) for table in tables
        }
        checkpoint = scratch_path(spark)
        for _ in _append_in_time_order(messages_by_path, "arrived_at"):
            job(
                spark, *map(FolderTopic, messages_by_path), *job_args, checkpoint
            ).awaitTermination()


def replay_files(
    spark: SparkSession, data_dir: str, job: StreamingJob, *job_args: object
) -> None:
    """Replay a dataset's pending CSV files through a job in delivery order, keeping files whole."""
    lines = load(spark, data_dir, "track_lines")
    with scratch_scope(spark):
        landing_dir = scratch_path(spark)
        checkpoint = scratch_path(spark)
        files = materialise(
            lines.groupBy("file_name").agg(F.max("delivered_at").alias("due_at"))
        )
        for time_filter in _time_range_filters(files.select("due_at")):
            batch_files = files.filter(time_filter).select("file_name")
            write_files(
                lookup_join(lines, batch_files, ["file_name"], "left_semi"), landing_dir
            )
            job(spark, landing_dir, *job_args, checkpoint).awaitTermination()
