"""Session cleaning, marts, load and audits on small hand-built inputs, plus error bounds."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from driftwood.jobs import sessions as jobs
from driftwood.operators import audit
from driftwood.plans import marts, sessions
from driftwood.plans.warehouse import EmptySourceError, SessionWarehouse
from driftwood.sources.documents import wait_for_rows

DOC_SCHEMA = ("doc_id string, doc_seq bigint, session_id string, user_id string, start_time string, "
              "end_time string, pages_visited array<string>, device string, actions array<string>, "
              "ingested_at timestamp")


def _dev(t):
    return None if t is None else json.dumps({"type": t, "os": "x", "browser": "y"})


@pytest.fixture()
def edge_docs(spark):
    # Made-up session documents covering version ties, padding, zones and invalid rows.
    d = "2025-03-01T"
    rows = [
        ("a1", 1, "s1", "u1", d + "10:00:00Z", d + "10:05:00Z", ["/a"], _dev("mobile"), ["login"]),
        ("a2", 2, " s1\t", "u1", d + "10:00:00Z", d + "10:10:00Z", ["/a", "/b", "/a"], _dev("Mobile"),
         ["login", "search"]),
        ("a3", 3, "s1", "u9", d + "10:00:00Z", d + "10:10:00Z", ["/z"], _dev("tablet"), ["login"]),
        ("a4", 4, "s2", "u1", "2025-03-02T02:55:00+03:00", "2025-03-02T00:05:03Z", ["/a"], _dev("tv"), ["login"]),
        ("a5", 5, "s3", "u2", d + "12:00:00Z", d + "12:00:01Z", None, None, None),
        ("a6", 6, "s4", "u2", d + "13:00:00Z", d + "13:30:00Z", ["/a"], _dev("desktop"), ["login"]),
        ("a7", 7, "s4", " ", d + "13:00:00Z", d + "14:00:00Z", ["/z"], _dev("mobile"), ["login"]),
        ("a8", 8, "s5", "u2", d + "15:00:00Z", d + "15:00:00Z", ["/z"], _dev("mobile"), ["login"]),
        ("a9", 9, None, "u2", d + "15:00:00Z", d + "15:10:00Z", ["/z"], _dev("mobile"), ["login"]),
        ("a10", 10, "s6", "u2", d + "16:00:00Z", None, ["/z"], _dev("mobile"), ["login"]),
        ("a11", 11, "s7", "u3", "2025-02-30T10:00:00Z", d + "16:00:00Z", ["/z"], _dev("mobile"), ["login"]),
    ]
    ts = dt.datetime(2025, 3, 5)
    return spark.createDataFrame([(*r, ts) for r in rows], DOC_SCHEMA)


def test_edge_fixture_cleaning_and_marts(spark, edge_docs):
    clean = {r["session_id"]: r for r in sessions.clean_sessions(edge_docs).collect()}
    assert sorted(clean) == ["s1", "s2", "s3", "s4"]
    assert clean["s1"]["pages_visited"] == ["/a", "/b"] and clean["s1"]["user_id"] == "u1"
    assert str(clean["s1"]["session_duration_minutes"]) == "10.00"
    assert str(clean["s2"]["session_duration_minutes"]) == "10.05"
    assert str(clean["s3"]["session_duration_minutes"]) == "0.02"
    assert clean["s3"]["device"] == "{}" and clean["s3"]["pages_visited"] == []
    assert str(clean["s4"]["session_duration_minutes"]) == "30.00"
    activity = sorted(tuple(str(x) if not hasattr(x, "asDict") else tuple(x) for x in r)
                      for r in marts.user_activity(sessions.clean_sessions(edge_docs)).collect())
    assert activity == [
        ("2025-03-01", "u1", "2", "20.05", "10.03", "3", "3", (1, 0, 0)),
        ("2025-03-01", "u2", "2", "30.02", "15.01", "1", "1", (0, 1, 0)),
    ]
    pop = sorted(tuple(str(x) for x in r)
                 for r in marts.page_action_popularity(sessions.clean_sessions(edge_docs)).collect())
    assert pop == [
        ("2025-03-01", "action", "login", "3", "2"),
        ("2025-03-01", "action", "search", "1", "1"),
        ("2025-03-01", "page", "/a", "3", "2"),
        ("2025-03-01", "page", "/b", "1", "1"),
    ]


def test_edge_fixture_rejects_and_duplicates(spark, edge_docs):
    rejects = {r["doc_id"]: r["reason"] for r in sessions.rejected_documents(edge_docs).collect()}
    assert rejects == {"a7": "missing_user_id", "a8": "not_after_start", "a9": "missing_session_id",
                       "a10": "missing_time", "a11": "bad_time"}
    dups = {r["doc_id"]: (r["winner_doc_id"], r["same_start"])
            for r in sessions.superseded_documents(edge_docs).collect()}
    assert dups == {"a1": ("a2", True), "a3": ("a2", True)}
    bad = [(r["doc_id"], r["field"]) for r in sessions.unparseable_times(edge_docs).collect()]
    assert bad == [("a11", "start_time")]
    with pytest.raises(sessions.UnparseableTimeError):
        sessions.require_parseable_times(edge_docs)


def test_second_load_cases(spark, edge_docs, tmp_path):
    wh = SessionWarehouse(spark, str(tmp_path / "wh"))
    stored = sessions.clean_sessions(edge_docs).withColumn("loaded_at", F.lit(dt.datetime(2025, 3, 2)))
    wh.seed(stored)
    # s4 again with an earlier end (overwrites), and with a corrected start (adds a row).
    later = edge_docs.filter(F.col("doc_id") == "a6").withColumn("end_time", F.lit("2025-03-01T13:20:00Z"))
    moved = edge_docs.filter(F.col("doc_id") == "a6").withColumn("doc_id", F.lit("b1")).withColumn(
        "session_id", F.lit("s8")).withColumn("start_time", F.lit("2025-03-01T12:59:00Z"))
    wh.load(later.unionByName(moved), dt.datetime(2025, 3, 3))
    rows = {(r["session_id"], r["start_time"].isoformat()): r for r in wh.table().collect()}
    assert str(rows[("s4", "2025-03-01T13:00:00")]["session_duration_minutes"]) == "20.00"
    assert rows[("s4", "2025-03-01T13:00:00")]["loaded_at"] == dt.datetime(2025, 3, 3)
    assert rows[("s1", "2025-03-01T10:00:00")]["loaded_at"] == dt.datetime(2025, 3, 2)
    assert ("s8", "2025-03-01T12:59:00") in rows and len(rows) == 5
    with pytest.raises(EmptySourceError):
        wh.load(edge_docs.limit(0), dt.datetime(2025, 3, 4))


def test_load_with_only_invalid_documents_changes_nothing(spark, edge_docs, tmp_path):
    wh = SessionWarehouse(spark, str(tmp_path / "wh"))
    stored = sessions.clean_sessions(edge_docs).withColumn("loaded_at", F.lit(dt.datetime(2025, 3, 2)))
    wh.seed(stored)
    before = sorted(map(tuple, wh.table().collect()))
    wh.load(edge_docs.filter(F.col("doc_id").isin("a7", "a8", "a9")), dt.datetime(2025, 3, 3))
    assert sorted(map(tuple, wh.table().collect())) == before


def test_audit_counts_every_duplicate_row(spark):
    # Made-up stored rows: a repeated key, a NULL user and an end before start.
    t0, t1 = dt.datetime(2025, 1, 1, 10), dt.datetime(2025, 1, 1, 9)
    rows = [("s1", t0, "u", t0, None), ("s1", t0, "u", t0, None), ("s2", t0, None, t1, None)]
    df = spark.createDataFrame(rows, "session_id string, start_time timestamp, user_id string, end_time timestamp, "
                                     "x string").selectExpr(
        "*", "cast(1 as decimal(10,2)) as session_duration_minutes", "array('a') as pages_visited",
        "'{}' as device", "array('b') as actions", "current_timestamp() as loaded_at")
    report = {r["rule"]: r["violations"] for r in audit.run_rules(df, audit.stored_session_rules()).collect()}
    assert report["duplicate_key"] == 2 and report["not_null_user_id"] == 1
    assert report["end_not_after_start"] == 3
    with pytest.raises(audit.ConstraintViolation):
        audit.require_passed(audit.run_rules(df, audit.stored_session_rules()), "stored_sessions")


def test_device_labels(spark):
    # Made-up device texts: padded, mixed case, non-text, absent and non-JSON.
    texts = ['{"type": " Tablet "}', '{"type": "MOBILE"}', '{"type": 5}', '{"os": "x"}', "mobile", "{}",
             '{"type": "  "}', '{"type": null}', '["tablet"]']
    df = spark.createDataFrame([(f"s{i}", dt.datetime(2025, 1, 1), t) for i, t in enumerate(texts)],
                               "session_id string, start_time timestamp, device string")
    got = [r["device_label"] for r in marts.device_labels(df).orderBy("session_id").collect()]
    assert got == ["tablet", "mobile", "unknown", "unknown", "unknown", "unknown", "unknown", "unknown", "unknown"]


def test_documents_parse_back_to_stored_rows(spark, sf001):
    stored = {(r["session_id"], r["start_time"]): r
              for r in spark.read.parquet(f"{sf001}/stored_sessions.parquet").collect()}
    docs = jobs.sessions_to_documents(spark, sf001).collect()
    assert len(docs) == len(stored)
    for d in docs:
        s = stored[(d["session_id"], d["start_time"])]
        doc = json.loads(d["document"])
        assert doc["session_id"] == s["session_id"] and doc["user_id"] == s["user_id"]
        assert dt.datetime.fromisoformat(doc["start_time"].replace("Z", "+00:00")).replace(tzinfo=None) \
            == s["start_time"]
        assert doc["end_time"].endswith("Z")
        assert str(doc["session_duration_minutes"]) == str(float(s["session_duration_minutes"])) or \
            abs(doc["session_duration_minutes"] - float(s["session_duration_minutes"])) < 1e-9
        assert doc["pages_visited"] == s["pages_visited"] and doc["actions"] == s["actions"]
        try:
            parsed = json.loads(s["device"])
        except ValueError:
            parsed = None
        assert doc["device"] == (parsed if isinstance(parsed, dict) else s["device"])


def _within(estimate, exact):
    return estimate == exact if exact <= 100 else abs(estimate - exact) <= 0.05 * exact


def test_approx_counts_within_bounds(spark, sf001):
    stored = spark.read.parquet(f"{sf001}/stored_sessions.parquet")
    exact_days = {r["activity_date"]: r["n"] for r in stored.groupBy(F.to_date("start_time").alias("activity_date"))
                  .agg(F.count_distinct("user_id").alias("n")).collect()}
    for r in jobs.approx_daily_active_users(spark, sf001).collect():
        assert _within(r["active_users"], exact_days[r["activity_date"]])
    exact = {(r["activity_date"], r["item_type"], r["item_value"]): (r["hits"], r["unique_users"])
             for r in jobs.page_action_popularity_daily(spark, sf001).collect()}
    approx = jobs.approx_page_action_popularity(spark, sf001).collect()
    assert len(approx) == len(exact)
    for r in approx:
        hits, users = exact[(r["activity_date"], r["item_type"], r["item_value"])]
        assert r["hits"] == hits and r["unique_users"] >= 1 and _within(r["unique_users"], users)


def test_approx_is_exact_for_small_and_close_for_large(spark):
    df = spark.range(0, 20000).select((F.col("id") % 5).alias("g"), (F.col("id") * 7919 % 20000).cast("string")
                                      .alias("user_id"), F.lit(dt.datetime(2025, 1, 1)).alias("start_time"))
    small = spark.range(0, 100).select(F.lit(9).cast("long").alias("g"), F.col("id").cast("string").alias("user_id"),
                                       F.lit(dt.datetime(2025, 1, 1)).alias("start_time"))
    got = {r["g"]: r["n"] for r in df.unionByName(small).groupBy("g").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", marts.SKETCH_LG_K)).alias("n")).collect()}
    assert got[9] == 100
    assert all(abs(got[g] - 4000) <= 200 for g in range(5))


def test_wait_for_rows_times_out(spark, tmp_path):
    with pytest.raises(TimeoutError):
        wait_for_rows(lambda: spark.read.parquet(str(tmp_path / "missing")), timeout_s=0.2, poll_s=0.1)
    assert wait_for_rows(lambda: spark.range(3), timeout_s=1, poll_s=0.1) == 3
