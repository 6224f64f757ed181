"""Message topics backed by shared storage or Kafka. Both transports use the ``schemas.MESSAGES`` schema."""

from dataclasses import dataclass
from datetime import datetime
from functools import reduce
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.sql import exprs, literal, aliased_columns, is_in
from tickloom.functions.times import in_range
from tickloom.schemas import MESSAGES
from tickloom.sources.datasets import Dataset
from tickloom.sources.tables import FILES_PER_BATCH, file_stream, rebalance_payloads

MAX_KAFKA_PARTITIONS = 1 << 16


class Subscription(NamedTuple):
    """Consumer options: the maximum number of files per micro-batch and the time before which messages are skipped."""

    files_per_batch: int | None = FILES_PER_BATCH
    since: datetime | None = None


FROM_EARLIEST = Subscription()

# For consumers with a watermark. Files written together are unordered, so splitting them across micro-batches
# would make some rows late.
FULL_BACKLOG = Subscription(files_per_batch=None)


class TopicTransport(Protocol):
    """A transport for keyed JSON messages."""

    def publish(
        self, messages: DataFrame, producer: str, retry_since: datetime | None = None
    ) -> None:
        """Send each message to the topic named in its ``topic`` column."""

    def read(self, *topics: str) -> DataFrame:
        """Read all messages currently in the topics."""

    def stream(
        self, *topics: str, subscription: Subscription = FROM_EARLIEST
    ) -> DataFrame:
        """Read the topics as a single stream."""


@dataclass(frozen=True)
class FileTransport:
    """Topics stored in ``<root>/producer=<name>/topic=<name>`` directories, with exactly-once delivery."""

    spark: SparkSession
    root: str

    def publish(
        self, messages: DataFrame, producer: str, retry_since: datetime | None = None
    ) -> None:
        """Append the messages to the producer's directory for each topic."""
        envelope_columns = [column for column in MESSAGES if column != "payload"]
        path = f"{self.root}/producer={producer}"
        dataset = Dataset(
            self.spark,
            path,
            MESSAGES,
            {"topic": "topic"},
            identity=envelope_columns,
            time_column="published_at",
        )
        dataset.append(messages, retry_since)

    def read(self, *topics: str) -> DataFrame:
        """Read all messages currently in the topics."""
        return (
            Dataset(self.spark, self.root, MESSAGES)
            .read()
            .filter(is_in("topic", topics))
            .select(*MESSAGES)
        )

    def stream(
        self, *topics: str, subscription: Subscription = FROM_EARLIEST
    ) -> DataFrame:
        """Read the topics as a single stream. The micro-batch file limit applies per topic."""
        file_schema = {
            name: dtype for name, dtype in MESSAGES.items() if name != "topic"
        }
        streams = (
            file_stream(self.spark, file_schema, subscription.files_per_batch)
            .parquet(f"{self.root}/producer=*/topic={topic}")
            .filter(
                in_range("_metadata.file_modification_time", subscription.since, None)
            )
            .withColumns(exprs(topic=literal(topic)))
            for topic in topics
        )
        return rebalance_payloads(
            reduce(DataFrame.unionByName, streams).select(*MESSAGES)
        )


@dataclass(frozen=True)
class KafkaTransport:
    """Topics on a Kafka cluster, with at-least-once delivery. Requires Spark's Kafka connector."""

    spark: SparkSession
    servers: str
    messages_per_batch: int | None = None

    def publish(
        self, messages: DataFrame, producer: str, retry_since: datetime | None = None
    ) -> None:
        """Send the messages to Kafka. A retry sends them again, which may produce duplicates."""
        records = messages.select(
            "topic", *aliased_columns(key="message_key", value="payload")
        )
        records.write.format("kafka").option(
            "kafka.bootstrap.servers", self.servers
        ).save()

    def read(self, *topics: str) -> DataFrame:
        """Read all messages currently in the topics."""
        return from_kafka_records(
            self.spark.read.format("kafka").options(**self._options(topics)).load()
        )

    def stream(
        self, *topics: str, subscription: Subscription = FROM_EARLIEST
    ) -> DataFrame:
        """Read the topics as a single stream, with at most ``messages_per_batch`` messages per micro-batch."""
        options = {
            **self._options(topics),
            "startingOffsets": "latest" if subscription.since else "earliest",
        }
        if self.messages_per_batch:
            options["maxOffsetsPerTrigger"] = str(self.messages_per_batch)
        return rebalance_payloads(
            from_kafka_records(
                self.spark.readStream.format("kafka").options(**options).load()
            )
        )

    def _options(self, topics: tuple[str, ...]) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, "subscribe": ",".join(topics)}


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages. Message IDs are unique within a topic and increase within a partition."""
    return records.select(
        *aliased_columns(
            message_id=f"`offset` * {MAX_KAFKA_PARTITIONS} + `partition`",
            topic="topic",
            message_key="string(key)",
            payload="string(value)",
            published_at="`timestamp`",
        )
    )
