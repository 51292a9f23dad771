"""Streaming loads: equal to their batch definitions, whatever the batch cuts and restarts."""

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from driftwood.jobs import orders_sql, sessions_sql, streams, topics_sql
from driftwood.streaming.orders import StreamingOrderStore
from driftwood.streaming.sessions import StreamingSessionStore
from tests.oracle import assert_same, duck, rows_of

CASES = {
    "stream_session_upsert": sessions_sql.STREAM_SESSION_UPSERT_SQL,
    "stream_user_activity_daily": sessions_sql.STREAM_USER_ACTIVITY_DAILY_SQL,
    "stream_page_action_popularity": sessions_sql.STREAM_PAGE_ACTION_POPULARITY_SQL,
    "stream_order_updates": orders_sql.STREAM_ORDER_UPDATES_SQL,
    "stream_topic_events": topics_sql.STREAM_TOPIC_EVENTS_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_stream_matches_expected_sql(spark, sf001, name):
    assert_same(getattr(streams, name)(spark, sf001), duck(sf001), CASES[name])


def _split(src, out_dir, key, parts):
    """Write the rows of ``src`` as ``parts`` arrival files ordered by ``key``."""
    table = pq.read_table(src).sort_by(key)
    n = table.num_rows
    files = []
    for i in range(parts):
        piece = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        path = os.path.join(out_dir, f"part-{i:03d}.parquet")
        pq.write_table(piece, path)
        files.append(path)
    return files


def test_session_stream_survives_restart_and_batch_cuts(spark, sf0001, tmp_path):
    arrivals = tmp_path / "arrivals"
    staged = tmp_path / "staged"
    arrivals.mkdir()
    staged.mkdir()
    # The real documents, cut into arrival files by ingestion order.
    files = _split(os.path.join(sf0001, "session_docs.parquet"), str(staged),
                   [("ingested_at", "ascending"), ("doc_seq", "ascending")], 5)
    store = StreamingSessionStore(spark, str(tmp_path / "store"))
    store.seed(spark.read.parquet(os.path.join(sf0001, "stored_sessions.parquet")))
    checkpoint = str(tmp_path / "checkpoint")
    for batch in (files[:2], files[2:]):
        for f in batch:
            os.rename(f, arrivals / os.path.basename(f))
        q = store.start(streams._stream(spark, str(arrivals), streams.SESSION_DOCS_SCHEMA, 1), checkpoint)
        q.awaitTermination()
    con = duck(sf0001)
    assert_same(store.sessions(), con, sessions_sql.STREAM_SESSION_UPSERT_SQL)
    assert_same(store.activity_mart(), con, sessions_sql.STREAM_USER_ACTIVITY_DAILY_SQL)
    assert_same(store.popularity_mart(), con, sessions_sql.STREAM_PAGE_ACTION_POPULARITY_SQL)


def test_order_stream_applies_each_batch_once(spark, sf001, tmp_path):
    arrivals = tmp_path / "arrivals"
    arrivals.mkdir()
    updates = pq.read_table(os.path.join(sf001, "order_updates.parquet"))
    batches = sorted(set(updates.column("batch_no").to_pylist()))
    store = StreamingOrderStore(spark, str(tmp_path / "store"), buckets=8)
    store.seed(spark.read.parquet(os.path.join(sf001, "shop_orders.parquet")))
    checkpoint = str(tmp_path / "checkpoint")
    # One arrival file per batch; the stream is stopped and restarted halfway.
    for half in (batches[: len(batches) // 2], batches[len(batches) // 2:]):
        for b in half:
            pq.write_table(updates.filter(pc.equal(updates.column("batch_no"), b)),
                           str(arrivals / f"batch-{b:03d}.parquet"))
        q = store.start(streams._stream(spark, str(arrivals), streams.ORDER_UPDATES_SCHEMA, 3), checkpoint)
        q.awaitTermination()
    assert_same(store.orders(), duck(sf001), orders_sql.APPLY_ORDER_UPDATES_SQL)


def test_topic_stream_resumes_without_loss_or_repeats(spark, sf001, tmp_path):
    from driftwood.plans import topics
    from driftwood.sources.topics import stream_recorded_topic
    from driftwood.streaming.topics import start_event_ingest
    arrivals = tmp_path / "arrivals"
    staged = tmp_path / "staged"
    arrivals.mkdir()
    staged.mkdir()
    # The real records, cut into arrival files by offset.
    files = _split(os.path.join(sf001, "topic_records.parquet"), str(staged),
                   [("offset", "ascending"), ("partition", "ascending")], 4)
    table, checkpoint = str(tmp_path / "events"), str(tmp_path / "checkpoint")
    for batch in (files[:1], files[1:3], files[3:]):
        for f in batch:
            os.rename(f, arrivals / os.path.basename(f))
        start_event_ingest(stream_recorded_topic(spark, str(arrivals), 1), table, checkpoint).awaitTermination()
    got = spark.read.parquet(table)
    want = topics.decode_events(spark.read.parquet(os.path.join(sf001, "topic_records.parquet")))
    assert rows_of(got) == rows_of(want)
