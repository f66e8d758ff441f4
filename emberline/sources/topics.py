"""Message topics between the publish and load jobs, backed by Kafka or by a folder.

Both accept rows of `response_id`, `record_index`, `message_key` and `payload`, and return them
on read with `message_id` and `published_at` added.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    lit,
    monotonically_increasing_id,
    octet_length,
    timestamp_add,
    unix_micros,
)

from emberline.functions.times import EPOCH, timestamp_literal, utc_now
from emberline.schema import MESSAGES, ddl
from emberline.sources import filesystem, layouts
from emberline.sources.folder import stream_files

KAFKA_SCHEME = "kafka://"

# Lineage columns that identify a message's source record; sent as headers in Kafka.
_ORIGIN_COLUMNS = {"response_id": "bigint", "record_index": "int"}
_TOPIC_LAYOUT = replace(layouts.MESSAGES, columns={**MESSAGES, **_ORIGIN_COLUMNS})

# A Kafka message's ID is its offset shifted left by this many bits, plus its partition.
_PARTITION_BITS = 16
# Kafka's default maximum request size, and the bytes reserved for header and framing overhead.
_KAFKA_REQUEST_BYTES = 1024**2
_KAFKA_FRAMING_BYTES = 256


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as a folder of Parquet files. `options` configure the file stream source."""

    spark: SparkSession
    path: str
    options: Mapping[str, str] = field(default_factory=dict)
    max_payload_bytes: int = 2**31 - 1

    def accepts(self) -> Column:
        """Return a predicate for messages within this topic's payload size limit."""
        return octet_length("payload") <= self.max_payload_bytes

    def publish(self, messages_df: DataFrame) -> None:
        """Append messages to the topic. IDs are unique only within a published batch."""
        output_df = messages_df.withColumns(
            {
                "message_id": monotonically_increasing_id(),
                "published_at": timestamp_literal(utc_now()),
            }
        )
        output_df.select(*_TOPIC_LAYOUT.columns).write.mode("append").parquet(self.path)

    def read(self) -> DataFrame:
        """Read all messages published so far."""
        reader = self.spark.read.schema(ddl(_TOPIC_LAYOUT.columns))
        return reader.parquet(filesystem.escape_glob(self.path))

    def read_stream(self) -> DataFrame:
        """Stream messages, starting from the earliest."""
        return stream_files(
            self.spark, filesystem.escape_glob(self.path), _TOPIC_LAYOUT, **self.options
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the `spark-sql-kafka-0-10` connector, configured by `options`."""

    spark: SparkSession
    servers: str
    topic: str
    options: Mapping[str, str] = field(default_factory=dict)

    def producer_options(self) -> dict[str, str]:
        """Return options that wait for all in-sync replicas and preserve ordering on retries."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.topic,
            "kafka.acks": "all",
            "kafka.retries": "3",
            "kafka.max.in.flight.requests.per.connection": "1",
            "kafka.compression.type": "zstd",
            **self.options,
        }

    def accepts(self) -> Column:
        """Return a predicate for messages within `kafka.max.request.size`, checked uncompressed."""
        limit = int(self.options.get("kafka.max.request.size", _KAFKA_REQUEST_BYTES))
        size = octet_length("payload") + coalesce(octet_length("message_key"), lit(0))
        return size <= limit - _KAFKA_FRAMING_BYTES

    def consumer_options(self) -> dict[str, str]:
        """Return options that start at the earliest offset and cap the messages per micro-batch."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.topic,
            "startingOffsets": "earliest",
            "includeHeaders": "true",
            "maxOffsetsPerTrigger": "1000000",
            **self.options,
        }

    def publish(self, messages_df: DataFrame) -> None:
        """Publish messages with at-least-once delivery."""
        to_kafka_records(messages_df).write.format("kafka").options(
            **self.producer_options()
        ).save()

    def read(self) -> DataFrame:
        """Read all messages that the topic still retains."""
        reader = self.spark.read.format("kafka").options(**self.consumer_options())
        return from_kafka_records(reader.load())

    def read_stream(self) -> DataFrame:
        """Stream messages, starting from the earliest offset."""
        reader = self.spark.readStream.format("kafka").options(
            **self.consumer_options()
        )
        return from_kafka_records(reader.load())


Topic = FolderTopic | KafkaTopic


def open_topic(
    spark: SparkSession, address: str, options: Mapping[str, str] | None = None
) -> Topic:
    """Return a Kafka topic for `kafka://host:port[,host:port]/name`, otherwise a folder topic."""
    if not address.startswith(KAFKA_SCHEME):
        return FolderTopic(spark, address, options or {})
    servers, _, name = address.removeprefix(KAFKA_SCHEME).partition("/")
    if not servers or not name:
        raise ValueError(f"Expected {KAFKA_SCHEME}host:port/topic, not {address!r}")
    return KafkaTopic(spark, servers, name, options or {})


def to_kafka_records(messages_df: DataFrame) -> DataFrame:
    """Convert messages to the schema that Spark's Kafka sink expects."""
    headers = (
        f"struct('{name}' AS key, binary(string({name})) AS value)"
        for name in _ORIGIN_COLUMNS
    )
    return messages_df.selectExpr(
        "binary(message_key) AS key",
        "binary(payload) AS value",
        f"array({', '.join(headers)}) AS headers",
    )


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert Kafka records to messages. A lineage column is null if its header is missing."""
    published_at = timestamp_add(
        "MICROSECOND", unix_micros("timestamp"), timestamp_literal(EPOCH)
    )
    return records_df.withColumn("published_at", published_at).selectExpr(
        f"shiftleft(offset, {_PARTITION_BITS}) + partition AS message_id",
        "published_at",
        "string(key) AS message_key",
        "string(value) AS payload",
        *(
            f"try_cast(string(get(filter(headers, h -> h.key = '{name}'), 0).value) AS {data_type})"
            f" AS {name}"
            for name, data_type in _ORIGIN_COLUMNS.items()
        ),
    )
