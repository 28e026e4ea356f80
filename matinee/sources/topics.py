"""Kafka and file-backed event topics. Both return rows with the ``event_messages`` schema."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, regexp_extract, spark_partition_id

from matinee.operators.ordering import partition_row_offset
from matinee.sources.filesystem import HadoopPath
from matinee.sources.parquet import read_files, stream_files
from matinee.tables import EVENT_MESSAGES, Table

LATEST, EARLIEST = "latest", "earliest"
KAFKA_SCHEME = "kafka://"


class Topic(Protocol):
    """A partitioned log of unkeyed messages."""

    def publish(self, df: DataFrame, batch_id: str) -> None:
        """Publish the ``value`` column. ``batch_id`` identifies the batch across retries."""

    def read(self) -> DataFrame:
        """Read all messages, starting from the earliest offsets."""

    def subscribe(self, progress: HadoopPath, starting: str = LATEST) -> DataFrame:
        """Stream the messages. ``starting`` is ignored once ``progress`` holds a checkpoint."""


def open_topic(spark: SparkSession, uri: str) -> Topic:
    """Open a Kafka topic for ``kafka://<servers>/<name>``, or else a file-backed topic."""
    if uri.startswith(KAFKA_SCHEME):
        servers, _, name = uri.removeprefix(KAFKA_SCHEME).partition("/")
        if not servers or not name:
            raise ValueError(f"Expected {KAFKA_SCHEME}<servers>/<name>, not {uri}")
        return KafkaTopic(spark, servers, name)
    return FolderTopic(spark, uri)


@dataclass(frozen=True)
class KafkaTopic(Topic):
    """A Kafka topic. Requires Spark's Kafka connector; retries may publish duplicates."""

    spark: SparkSession
    servers: str
    name: str
    max_batch_messages: int = 100_000_000

    def publish(self, df: DataFrame, batch_id: str) -> None:
        writer = df.select("value").write.format("kafka")
        writer.options(**self._connection, topic=self.name).save()

    def read(self) -> DataFrame:
        reader = self.spark.read.format("kafka")
        return from_kafka(
            reader.options(**self._connection, subscribe=self.name).load()
        )

    def subscribe(self, progress: HadoopPath, starting: str = LATEST) -> DataFrame:
        reader = self.spark.readStream.format("kafka").options(
            **self._connection,
            subscribe=self.name,
            startingOffsets=_validate_starting_offsets(starting),
            maxOffsetsPerTrigger=self.max_batch_messages,
        )
        return from_kafka(reader.load())

    @property
    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers}


def from_kafka(records: DataFrame) -> DataFrame:
    """Convert Kafka records to the ``event_messages`` schema."""
    renames = {
        "offset": "topic_offset",
        "partition": "topic_partition",
        "timestamp": "arrived_at",
    }
    return EVENT_MESSAGES.conform(records.withColumnsRenamed(renames))


class FolderTopic(Topic):
    """A topic backed by Parquet files. Concurrent producers are not supported.

    Each batch is written atomically to a numbered subdirectory. Republishing the same batch ID is
    a no-op. Each batch's offsets continue from the maximum offset of the previous batch.
    """

    def __init__(self, spark: SparkSession, path: str, table: Table = EVENT_MESSAGES):
        self._spark = spark
        self._folder = HadoopPath(spark, str(path))
        self._table = table

    def publish(self, df: DataFrame, batch_id: str) -> None:
        metadata_cols = {
            "topic_partition": spark_partition_id(),
            "topic_offset": partition_row_offset() + self._next_offset(),
            "arrived_at": current_timestamp(),
        }
        self.deliver(df.withColumns(metadata_cols), batch_id)

    def deliver(self, df: DataFrame, batch_id: str) -> None:
        """Append rows unchanged, such as messages mirrored from another topic."""
        existing_dirs = self._folder.children()
        if batch_id not in {dir_name.partition("-")[2] for dir_name in existing_dirs}:
            batch_path = self._folder / f"{len(existing_dirs):012d}-{batch_id}"
            staging_path = batch_path.draft()
            self._table.conform(df).write.parquet(str(staging_path))
            staging_path.move_to(batch_path)

    def read(self) -> DataFrame:
        if not self._folder.children():
            return self._table.empty(self._spark)
        return self._spark.read.schema(self._table.ddl).parquet(self._publications)

    def subscribe(self, progress: HadoopPath, starting: str = LATEST) -> DataFrame:
        start_file = progress / "first_publication"
        if not start_file.exists():
            batch_count = len(self._folder.children())
            start_file.create_text(
                str(
                    batch_count if _validate_starting_offsets(starting) == LATEST else 0
                )
            )
        if not (start_index := int(start_file.read_text())):
            return self.stream()
        batch_index = regexp_extract(
            "_metadata.file_path", r"/([0-9]+)-[^/]*/[^/]*\z", 1
        )
        return self.stream().filter(batch_index.cast("bigint") >= start_index)

    def stream(self) -> DataFrame:
        """Stream all published batches, starting from the earliest."""
        return stream_files(self._spark, self._publications, self._table)

    def _next_offset(self) -> int:
        for dir_name in reversed(self._folder.children()):
            batch_df = read_files(
                self._spark, str(self._folder / dir_name), self._table
            )
            if (
                max_offset := batch_df.agg(F.max("topic_offset")).first()[0]
            ) is not None:
                return max_offset + 1
        return 0

    @property
    def _publications(self) -> str:
        return f"{self._folder}/[0-9]*"


def _validate_starting_offsets(starting: str) -> str:
    if starting not in (LATEST, EARLIEST):
        raise ValueError(f"starting must be {LATEST} or {EARLIEST}, not {starting}")
    return starting
