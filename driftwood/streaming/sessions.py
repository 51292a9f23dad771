"""Streaming session load: conditional upserts and incrementally refreshed marts.

Documents are cleaned per micro-batch and merged per (session_id,
start_time) key: the version with the latest end time (then the smallest
``doc_seq``) wins, and any document version replaces an originally stored
row. The winner does not depend on how the stream is cut into batches, so
replays after a restart change nothing. After each merge the daily marts
the store keeps are recomputed for the start dates the batch touched only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from driftwood.operators.merge import VersionedTable
from driftwood.plans import marts, sessions
from driftwood.runtime import small_parts
from driftwood.sinks.tables import conform, partition_values, read_partitioned, read_partitions, write_partitioned


def _version() -> list:
    return [F.col("version_end").desc_nulls_last(), F.col("version_seq").asc_nulls_last()]


class StreamingSessionStore:
    """Session table, and the marts named in ``marts_kept``, kept current from a stream of documents."""

    def __init__(self, spark: SparkSession, root: str, marts_kept: tuple[str, ...] = ("activity", "popularity")):
        self.spark = spark
        self.marts_kept = marts_kept
        self.root = root.rstrip("/")
        self.table = VersionedTable(spark, f"{self.root}/stored_sessions", sessions.UPSERT_KEYS,
                                    "start_date", _version())
        self.activity_path = f"{self.root}/marts/user_activity_daily"
        self.popularity_path = f"{self.root}/marts/page_action_popularity_daily"

    def seed(self, stored: DataFrame) -> None:
        """Start from the stored table; its rows carry no version."""
        rows = stored.select(*sessions.SESSION_COLUMNS).select(
            "*",
            F.lit(None).cast("timestamp").alias("version_end"),
            F.lit(None).cast("bigint").alias("version_seq"),
            F.to_date("start_time").alias("start_date"),
        )
        self.table.create(rows)
        self._write_marts(self.sessions(), only_touched=False)

    def sessions(self) -> DataFrame:
        return self.table.read().select(*sessions.SESSION_COLUMNS)

    def apply(self, docs: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch of raw documents and refresh the marts of its dates."""
        versions = sessions.versioned_sessions(docs).withColumn("start_date", F.to_date("start_time"))
        touched = self.table.merge(versions, f"{self.root}/staging/{batch_id}")
        dates = partition_values(touched, "start_date")
        if not dates or not self.marts_kept:
            return
        rows = read_partitions(self.spark, self.table.path, "start_date", dates).select(*sessions.SESSION_COLUMNS)
        self._write_marts(rows, only_touched=True)

    def _write_marts(self, rows: DataFrame, only_touched: bool) -> None:
        if "activity" in self.marts_kept:
            activity = conform(marts.user_activity(rows), marts.ACTIVITY_SCHEMA)
            write_partitioned(activity, self.activity_path, ["activity_date"], only_touched=only_touched)
        if "popularity" in self.marts_kept:
            popularity = conform(marts.page_action_popularity(rows), marts.POPULARITY_SCHEMA)
            with small_parts(self.spark):
                write_partitioned(popularity, self.popularity_path, ["activity_date"], only_touched=only_touched)

    def activity_mart(self) -> DataFrame:
        return conform(read_partitioned(self.spark, self.activity_path), marts.ACTIVITY_SCHEMA)

    def popularity_mart(self) -> DataFrame:
        return conform(read_partitioned(self.spark, self.popularity_path), marts.POPULARITY_SCHEMA)

    def start(self, docs_stream: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        writer = docs_stream.writeStream.foreachBatch(self.apply).option("checkpointLocation", checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
        return writer.start()
