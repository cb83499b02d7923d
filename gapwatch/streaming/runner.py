"""Helpers for starting streaming queries and writing micro-batches to tables exactly once."""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from gapwatch.sources.scratch import materialise, scratch_scope
from gapwatch.sources.storage import StoragePath
from gapwatch.sources.tables import Table


def start(
    writer: DataStreamWriter, checkpoint: str, interval: str | None
) -> StreamingQuery:
    """Start a query that triggers every ``interval``, or with ``availableNow`` if none is given."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def _get_writer_id(spark: SparkSession, checkpoint: str) -> str:
    """Get or create a writer id persisted in the checkpoint, so multiple streams can share a table."""
    writer_dir = StoragePath(spark, checkpoint) / "writer"
    if not writer_dir.names():
        (writer_dir / uuid.uuid4().hex).touch()
    return writer_dir.names()[0]


def start_append_stream(
    stream_df: DataFrame, table: Table, checkpoint: str, interval: str | None
) -> StreamingQuery:
    """Append a stateless stream to a table exactly once, creating the table if needed.

    Unlike Spark's file sink, this keeps existing rows visible and lets other jobs append too.
    """
    table.create()
    writer_id = _get_writer_id(stream_df.sparkSession, checkpoint)

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        # Filtering leaves few rows per task, so rebalance to avoid writing many small files.
        table.append(batch.hint("rebalance"), f"{writer_id}-{batch_id}")

    return start(stream_df.writeStream.foreachBatch(append_batch), checkpoint, interval)


def start_foreach_batch(
    stream_df: DataFrame,
    handler: Callable[[DataFrame, str], None],
    checkpoint: str,
    interval: str | None,
) -> StreamingQuery:
    """Call ``handler(batch, change_id)`` for every non-empty micro-batch.

    The batch is materialised first, so repeated reads do not parse the source or update state
    again. A batch replayed after a restart keeps the same change id.
    """
    spark = stream_df.sparkSession
    writer_id = _get_writer_id(spark, checkpoint)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            materialised = materialise(batch, spark)
            if not materialised.isEmpty():
                handler(materialised, f"{writer_id}-{batch_id}")

    return start(
        stream_df.writeStream.foreachBatch(process_batch), checkpoint, interval
    )
