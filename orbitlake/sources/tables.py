"""Reading named Parquet tables from a folder (``<folder>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orbitlake import schemas


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_archive_table(spark: SparkSession, folder: str) -> DataFrame:
    """The archive as one flat table, with the archive's column types."""
    return with_archive_types(read_table(spark, folder, "fix_archive"))


def with_archive_types(df: DataFrame) -> DataFrame:
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schemas.ARCHIVE.fields])


def read_topic_table(spark: SparkSession, folder: str) -> DataFrame:
    """A snapshot of the message topic with the Kafka record columns."""
    return spread_over_cores(read_table(spark, folder, "feed_messages"))


def spread_over_cores(df: DataFrame) -> DataFrame:
    """Spread rows over all cores when the scan yields fewer splits than cores.

    JSON parsing is the costly step on topic records; a snapshot stored as a
    single Parquet row group would otherwise be parsed by one task. Inputs
    with enough splits (any large table) are left as they are.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
