"""Item pairs, order versions, course results and strict device text, on rows made up for the tests."""

import datetime as dt
import json
from collections import Counter
from itertools import permutations

from driftwood.plans import items, marts, orders, sessions, topics


def test_pairs_of_a_user_who_viewed_everything(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(items, "ITEMS_PER_SLICE", 7)
    pages = {"all": [f"/item/{i}" for i in range(40)], "a": ["/item/1", "/item/2", "/item/1", "/browse", None], "b": ["/item/2", "/item/3", "/item/1"], "c": None, "d": ["/item/alone"]}
    rows = spark.createDataFrame([(user, own) for user, own in pages.items()] * 2, "user_id string, pages_visited array<string>")
    found = items.viewed_together(rows, str(tmp_path)).collect()
    viewed = {user: {page for page in own or [] if page and page.startswith("/item/")} for user, own in pages.items()}
    common = Counter(pair for own in viewed.values() for pair in permutations(own, 2))
    viewers = Counter(item for own in viewed.values() for item in own)
    expected = set()
    for item in {item for item, _ in common}:
        others = sorted((-n, other) for (one, other), n in common.items() if one == item)
        expected |= {(item, rank, other, -n, viewers[item]) for rank, (n, other) in enumerate(others[:10], 1)}
    assert {tuple(row) for row in found} == expected and len(found) == 400


def test_last_versions_are_the_updated_orders(spark, sf0001):
    table, updates = (spark.read.parquet(f"{sf0001}/{name}.parquet") for name in ("shop_orders", "order_updates"))
    last = orders.order_history(table, updates).filter("to_batch IS NULL").select(*orders.ORDER_COLUMNS)
    current = orders.apply_updates(table, updates)
    assert last.count() == current.count() and last.exceptAll(current).isEmpty()


def test_values_that_return_make_a_new_version(spark):
    day = dt.datetime(2025, 1, 1)
    table = spark.createDataFrame([(1, "Ann", "new", day)], "order_id long, customer_name string, status string, created_at timestamp_ntz").selectExpr("*", "1.00BD amount")
    steps = [(2, "new"), (3, "paid"), (5, "paid"), (6, "new"), (7, "New")]
    updates = spark.createDataFrame([(batch, 1, "Ann", status, day) for batch, status in steps], "batch_no int, order_id long, customer_name string, status string, created_at timestamp_ntz").selectExpr("*", "1.00BD amount")
    found = orders.order_history(table, updates).orderBy("version").select("version", "from_batch", "to_batch", "status").collect()
    assert [tuple(row) for row in found] == [(1, None, 3, "new"), (2, 3, 6, "paid"), (3, 6, 7, "new"), (4, 7, None, "New")]


def test_course_results_by_instant(spark):
    def record(offset, event_id, score, time, minute=0):
        value = json.dumps({"event_id": event_id, "student": "s", "course": "c", "score": score, "event_time": time})
        return (None, value.encode(), "t", 0, offset, dt.datetime(2025, 1, 1, 0, minute), 0)

    rows = [
        record(0, 5, 50, "2025-01-01T10:00:00+03:00"),  # 07:00 UTC, as early as event 4
        record(1, 4, 41, "2025-01-01T07:00:00Z"),
        record(2, 7, 70, "2025-01-01T09:00:00.0000001Z"),
        record(3, 9, 90, "2025-01-01T09:00:00Z"),
        record(4, 4, 40, "2025-01-01T07:00:00Z", minute=5),  # republished later
        record(5, 8, "80", "2025-01-01T23:00:00Z"),
    ]
    schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"
    found = topics.student_results(spark.createDataFrame(rows, schema)).collect()
    assert [(*row[:6], float(row[6])) for row in found] == [("s", "c", 4, 90, 40, 70, 62.5)]


def test_text_after_a_device_object_makes_it_no_object(spark):
    rows = [("a", '{"type":" Mobile"}'), ("b", '{"type":"mobile"} junk'), ("c", "tv")]
    devices = spark.createDataFrame(rows, "session_id string, device string").selectExpr("*", "timestamp'2025-01-01' start_time")
    assert {r["session_id"]: r["device_label"] for r in marts.device_labels(devices).collect()} == {"a": "mobile", "b": "unknown", "c": "unknown"}
    stored = devices.selectExpr("*", "'u' user_id", "start_time end_time", "1.00BD session_duration_minutes", "array('x') pages_visited", "array('y') actions")
    documents = {r["session_id"]: json.loads(r["document"])["device"] for r in sessions.stored_to_documents(stored).collect()}
    assert documents == {"a": {"type": " Mobile"}, "b": '{"type":"mobile"} junk', "c": "tv"}
