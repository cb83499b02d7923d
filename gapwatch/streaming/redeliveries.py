"""Deduplicate redelivered messages without a watermark, so out-of-order messages are never lost."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from gapwatch.schemas import LONG, TIMESTAMP, schema
from gapwatch.sources.scratch import materialise
from gapwatch.sources.tables import MergeTable, Table, hour_bucket

SEEN_MESSAGE = schema(message_id=LONG, arrived_at=TIMESTAMP)

Handler = Callable[[DataFrame, str], None]


def with_deduplication(spark: SparkSession, table: Table, handler: Handler) -> Handler:
    """Wrap a batch handler that writes to ``table`` so it processes each ``message_id`` once.

    Processed ids are stored alongside the table, partitioned by arrival hour. A redelivery keeps its
    original arrival time, so each batch is only checked against its own hourly partitions.
    """
    seen_ids = MergeTable(
        spark, table.annex("message_ids"), SEEN_MESSAGE, hour_bucket("arrived_at")
    )
    seen_ids.recover()

    def process_new_messages(batch: DataFrame, change_id: str) -> None:
        deduplicated = batch.dropDuplicates(["message_id"])
        new_messages = materialise(
            deduplicated.join(seen_ids.read_near(batch), "message_id", "left_anti")
        )
        handler(new_messages, change_id)
        # Record the ids last, so a replayed batch only skips messages that were fully processed.
        seen_ids.append(new_messages, change_id)

    return process_new_messages
