"""Message topics. Reads use ``schemas.MESSAGE_SCHEMA``; writes need only a ``payload`` column."""

import re
import secrets
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol
from urllib.parse import parse_qsl

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    current_timestamp,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    shiftleft,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamWriter

from gapwatch.schemas import MESSAGE_SCHEMA
from gapwatch.settings import batch_size
from gapwatch.sources.file_streams import file_stream_reader
from gapwatch.sources.storage import StoragePath

_KAFKA_OFFSET_BITS = 48
_SENT_AT_HEADER = "sent_at"


class Topic(Protocol):
    """The interface that jobs use to consume from and publish to a topic."""

    def read_stream(self, spark: SparkSession) -> DataFrame:
        """Stream all messages, starting from the earliest."""

    def publish(self, payloads: DataFrame) -> None:
        """Append a batch of payloads."""

    def stream_writer(self, payloads: DataFrame) -> DataStreamWriter:
        """Return an unstarted writer that appends a stream of payloads."""


def _with_message_metadata(payloads: DataFrame, message_id: Column) -> DataFrame:
    now = current_timestamp()
    return payloads.select(
        message_id.alias("message_id"),
        now.alias("sent_at"),
        now.alias("arrived_at"),
        "payload",
    )


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files, written by any number of batch jobs or by one stream.

    ``options``, such as credentials or ``maxRecordsPerFile``, apply to every reader and writer.
    """

    path: str
    max_files_per_batch: int | None = None
    must_exist: bool = False
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages published so far as a batch."""
        return (
            spark.read.schema(MESSAGE_SCHEMA).options(**self.options).parquet(self.path)
        )

    def read_stream(self, spark: SparkSession) -> DataFrame:
        """Stream all messages, starting from the earliest. Readers may start before any writer."""
        location = StoragePath(spark, self.path)
        pattern = self.path
        if location.is_file():
            # File stream sources accept a directory or glob pattern, but not a single file path.
            pattern = re.sub(r"([^/]+)$", r"{\1}", self.path)
        elif not self.must_exist:
            location.make_folder()
        reader = file_stream_reader(spark, self.max_files_per_batch).options(
            **self.options
        )
        return reader.schema(MESSAGE_SCHEMA).parquet(pattern)

    def publish(self, payloads: DataFrame) -> None:
        """Append a batch of payloads, writing all partitions in parallel."""
        if (StoragePath(payloads.sparkSession, self.path) / "_spark_metadata").exists():
            raise ValueError(
                f"a stream writes to {self.path}; its readers would miss a batch"
            )
        message_id = monotonically_increasing_id().bitwiseXOR(secrets.randbits(63))
        writer = _with_message_metadata(payloads, message_id).write.options(
            **self.options
        )
        writer.mode("append").parquet(self.path)

    def stream_writer(self, payloads: DataFrame) -> DataStreamWriter:
        """Return an unstarted writer that appends each payload exactly once."""
        messages = _with_message_metadata(payloads, xxhash64(expr("uuid()")))
        return messages.writeStream.format("parquet").options(
            **self.options, path=self.path
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector, which provides at-least-once writes.

    ``options`` are connector options, such as ``kafka.security.protocol``, and apply to every
    reader and writer. The send time is stored in a header as epoch microseconds. The record
    timestamp is used as the arrival time, so the topic should be configured with ``LogAppendTime``.
    """

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    @staticmethod
    def as_messages(records: DataFrame) -> DataFrame:
        """Convert Kafka records to messages, deriving the message id from partition and offset.

        ``sent_at`` defaults to the arrival time if the header is missing, and is null if the header
        is malformed.
        """
        partition_bits = shiftleft(col("partition").cast("long"), _KAFKA_OFFSET_BITS)
        header = get(F.filter("headers", lambda h: h["key"] == _SENT_AT_HEADER), 0)
        sent_at = timestamp_micros(header["value"].cast("string").try_cast("long"))
        return records.select(
            partition_bits.bitwiseOR(col("offset")).alias("message_id"),
            when(header.isNull(), col("timestamp")).otherwise(sent_at).alias("sent_at"),
            col("timestamp").alias("arrived_at"),
            col("value").cast("string").alias("payload"),
        )

    @staticmethod
    def as_records(payloads: DataFrame) -> DataFrame:
        """Convert payloads to Kafka records with a ``sent_at`` header."""
        now = unix_micros(current_timestamp()).cast("string").cast("binary")
        header = struct(lit(_SENT_AT_HEADER).alias("key"), now.alias("value"))
        return payloads.select(
            col("payload").alias("value"), array(header).alias("headers")
        )

    def read_stream(self, spark: SparkSession) -> DataFrame:
        """Stream all retained messages, starting from the earliest offset."""
        defaults = {
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "includeHeaders": "true",
        }
        if limit := batch_size(spark):
            defaults["maxOffsetsPerTrigger"] = str(limit)
        reader = spark.readStream.format("kafka").options(**self._options(**defaults))
        return self.as_messages(reader.load())

    def publish(self, payloads: DataFrame) -> None:
        """Append a batch of payloads, writing all partitions in parallel."""
        writer = self.as_records(payloads).write.format("kafka")
        writer.options(**self._options(topic=self.name)).save()

    def stream_writer(self, payloads: DataFrame) -> DataStreamWriter:
        """Return an unstarted writer that appends a stream of payloads."""
        writer = self.as_records(payloads).writeStream.format("kafka")
        return writer.options(**self._options(topic=self.name))

    def _options(self, **own: str) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **own, **self.options}


def open_topic(address: str) -> Topic:
    """Open a topic from a ``kafka://<servers>/<name>?<option>=<value>&...`` URI or a directory."""
    match = re.fullmatch(r"kafka://([^/]+)/([^?]+)\??(.*)", address)
    if match is None:
        return FolderTopic(address)
    return KafkaTopic(
        match[1], match[2], dict(parse_qsl(match[3], keep_blank_values=True))
    )
