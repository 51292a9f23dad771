"""Message topics read as bounded batches or as streams.

On a cluster the source is Kafka (``format("kafka")``); a topic can also be
kept as a Parquet table with the Kafka source's columns, which is how
recorded topics and tests feed the same decoding code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TOPIC_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, "
    "timestampType int"
)


def read_topic(spark: SparkSession, bootstrap_servers: str, topic: str) -> DataFrame:
    """Every record of ``topic`` from the earliest to the latest offset, as one batch."""
    return (
        spark.read.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .option("endingOffsets", "latest")
        .load()
    )


def stream_topic(spark: SparkSession, bootstrap_servers: str, topic: str) -> DataFrame:
    """The records of ``topic`` as a stream starting at the earliest offset."""
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .load()
    )


def read_recorded_topic(spark: SparkSession, path: str) -> DataFrame:
    """A topic recorded as Parquet with the Kafka source's columns."""
    return spark.read.schema(TOPIC_SCHEMA).parquet(path)


def stream_recorded_topic(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """A recorded topic folder as a stream: new files are new records."""
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
    return reader.parquet(path)
