"""Streaming jobs: the topic, session and order loads run as restartable streams.

Each job reads its input table's folder as a file stream (on a cluster the
same code takes a Kafka or change-stream source), runs until the input
available now is consumed, then starts once more from its checkpoint to
show that a restart resumes without losing or reapplying input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from driftwood import runtime
from driftwood.sources.topics import TOPIC_SCHEMA
from driftwood.streaming.orders import StreamingOrderStore
from driftwood.streaming.sessions import StreamingSessionStore
from driftwood.streaming.topics import start_event_ingest

SESSION_DOCS_SCHEMA = (
    "doc_id string, doc_seq bigint, session_id string, user_id string, start_time string, end_time string, "
    "pages_visited array<string>, device string, actions array<string>, ingested_at timestamp"
)
ORDER_UPDATES_SCHEMA = (
    "batch_no int, order_id bigint, customer_name string, status string, amount decimal(12,2), "
    "created_at timestamp_ntz"
)


def _is_dir(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, asked of the Hadoop file system that holds it."""
    try:
        jvm = spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(p).isDirectory()
    except Exception:
        import os

        return os.path.isdir(path)


def _stream(spark: SparkSession, path: str, schema: str, files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet table as a file stream; new files under it are new input.

    A table stored as a single file is watched through its folder with a
    file-name filter, since a file stream source needs a directory.
    """
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
    if _is_dir(spark, path):
        return reader.parquet(path)
    folder, name = path.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(folder)


def _run_twice(start) -> None:
    """Run a stream to the end of available input, then restart it from its checkpoint."""
    for _ in range(2):
        q = start()
        q.awaitTermination()


def stream_topic_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode the topic continuously into an event table that survives restarts."""
    runtime.configure(spark)
    run = runtime.run_dir(spark, "stream_topic_events")
    src = runtime.table_path(tables_dir, "topic_records")
    _run_twice(lambda: start_event_ingest(_stream(spark, src, TOPIC_SCHEMA), f"{run}/events", f"{run}/checkpoint"))
    return spark.read.parquet(f"{run}/events")


def session_store_from_stream(spark: SparkSession, docs_path: str, stored: DataFrame, root: str,
                              files_per_trigger: int | None = None,
                              marts_kept: tuple[str, ...] = ("activity", "popularity")) -> StreamingSessionStore:
    """Seed a store with ``stored`` and apply the documents under ``docs_path`` as a stream."""
    store = StreamingSessionStore(spark, root, marts_kept)
    store.seed(stored)
    _run_twice(lambda: store.start(_stream(spark, docs_path, SESSION_DOCS_SCHEMA, files_per_trigger),
                                   f"{root}/checkpoint"))
    return store


def _session_store(spark: SparkSession, tables_dir: str, job: str,
                   marts_kept: tuple[str, ...]) -> StreamingSessionStore:
    runtime.configure(spark)
    stored = runtime.read_table(spark, tables_dir, "stored_sessions")
    return session_store_from_stream(spark, runtime.table_path(tables_dir, "session_docs"), stored,
                                     runtime.run_dir(spark, job), marts_kept=marts_kept)


def stream_session_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored session table kept current by conditional upserts from a document stream."""
    return _session_store(spark, tables_dir, "stream_session_upsert", ()).sessions()


def stream_user_activity_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User activity mart kept current while documents stream in."""
    return _session_store(spark, tables_dir, "stream_user_activity_daily", ("activity",)).activity_mart()


def stream_page_action_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page and action popularity mart kept current while documents stream in."""
    return _session_store(spark, tables_dir, "stream_page_action_popularity",
                          ("popularity",)).popularity_mart()


def order_store_from_stream(spark: SparkSession, updates_path: str, shop_orders: DataFrame, root: str,
                            files_per_trigger: int | None = None) -> StreamingOrderStore:
    store = StreamingOrderStore(spark, root)
    store.seed(shop_orders)
    _run_twice(lambda: store.start(_stream(spark, updates_path, ORDER_UPDATES_SCHEMA, files_per_trigger),
                                   f"{root}/checkpoint"))
    return store


def stream_order_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders table kept current from a stream of upsert batches."""
    runtime.configure(spark)
    shop = runtime.read_table(spark, tables_dir, "shop_orders")
    store = order_store_from_stream(spark, runtime.table_path(tables_dir, "order_updates"), shop,
                                    runtime.run_dir(spark, "stream_order_updates"))
    return store.orders()
