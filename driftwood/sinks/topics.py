"""Publishing messages to a topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def encode_messages(messages: DataFrame) -> DataFrame:
    """``key`` and ``value`` text as UTF-8 bytes, the shape a topic sink takes."""
    return messages.select(F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))


def publish(messages: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Append ``key``/``value`` text messages to a Kafka topic."""
    (
        encode_messages(messages)
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .save()
    )


def publish_recorded(messages: DataFrame, path: str) -> DataFrame:
    """Append messages to a topic recorded as Parquet; returns what was appended as text."""
    encode_messages(messages).write.mode("append").parquet(path)
    return messages
