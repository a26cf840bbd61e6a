"""The message topic: Kafka when the connector is on the class path, files otherwise.

Offline, a topic is a folder of Parquet files with the Kafka record columns;
each file is one arrival, and a stream reads new files in order. The Kafka
variants are thin format-and-option adapters around the same DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orbitlake import schemas
from orbitlake.sources import fs

#: Every micro-batch has fixed costs: its log, state, hour folders and table versions.
BATCH_BYTES = 256 << 20


def stream_topic_files(spark: SparkSession, folder: str, files_per_trigger: int = 1) -> DataFrame:
    """Stream topic records from a folder of Parquet files, oldest file first."""
    return (spark.readStream.schema(schemas.TOPIC_RECORD)
            .option("maxFilesPerTrigger", files_per_trigger).parquet(folder))


def stream_table(spark: SparkSession, folder: str, name: str, schema: StructType,
                 batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Stream the table ``<folder>/<name>.parquet``, which may be one file or a folder of files.

    A micro-batch takes files up to ``batch_bytes``, at least one. So the number of
    batches follows the size of the table and not how many files it came in.
    """
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes)
    path = f"{folder.rstrip('/')}/{name}.parquet"
    if fs.is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def stream_kafka(spark: SparkSession, servers: str, topic: str,
                 starting_offsets: str = "latest", max_offsets_per_trigger: int | None = None
                 ) -> DataFrame:
    """Subscribe to one Kafka topic; lost offsets are tolerated as the ingest always has."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets)
              .option("failOnDataLoss", "false"))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.load()


def kafka_message_columns(messages: DataFrame) -> DataFrame:
    """Only the columns a Kafka sink accepts: key and value."""
    return messages.select(F.col("key").cast("binary"), F.col("value").cast("binary"))


def publish_kafka(messages: DataFrame, servers: str, topic: str) -> None:
    """Publish a batch of messages with leader acknowledgement (acks=1)."""
    (kafka_message_columns(messages).write.format("kafka")
     .option("kafka.bootstrap.servers", servers).option("topic", topic)
     .option("kafka.acks", "1").save())


def publish_files(messages: DataFrame, folder: str, order: list[str]) -> None:
    """Append messages to a file-backed topic in publication order.

    The global sort range-partitions the messages, so every task writes one
    contiguous stretch of the order and no task sees all of them.
    """
    messages.orderBy(*order).write.mode("append").parquet(folder)
