"""Physical plan shape and partitioning properties of the main jobs."""

import datetime as dt
import os

from pyspark.sql import functions as F

from driftwood import runtime
from driftwood.plans import marts, sensors, sessions, topics
from driftwood.plans.warehouse import SessionWarehouse
from driftwood.sinks.tables import read_partitions
from tests.oracle import rows_of


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_evaluation_in_hot_paths(spark, sf001):
    runtime.configure(spark)
    docs = spark.read.parquet(os.path.join(sf001, "session_docs.parquet"))
    stored = spark.read.parquet(os.path.join(sf001, "stored_sessions.parquet"))
    recs = spark.read.parquet(os.path.join(sf001, "topic_records.parquet"))
    readings = spark.read.parquet(os.path.join(sf001, "sensor_readings.parquet"))
    for df in [sessions.clean_sessions(docs), marts.user_activity(stored), marts.page_action_popularity(stored),
               topics.decode_events(recs), sensors.parsed_indoor(readings)]:
        plan = _plan(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_dedup_limits_groups_before_the_shuffle(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "session_docs.parquet"))
    plan = sessions.clean_sessions(docs)._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("WindowGroupLimit") == 2


def test_scans_read_only_needed_columns(spark, sf001):
    stored = spark.read.parquet(os.path.join(sf001, "stored_sessions.parquet"))
    plan = _plan(marts.user_activity(stored))
    assert "loaded_at" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_touched_partitions_are_pruned(spark, sf0001, tmp_path):
    runtime.configure(spark)
    wh = SessionWarehouse(spark, str(tmp_path / "wh"))
    wh.seed(spark.read.parquet(os.path.join(sf0001, "stored_sessions.parquet")))
    part = read_partitions(spark, wh.table_path, "start_date", [dt.date(2025, 1, 5)])
    scan = [line for line in _plan(part).splitlines() if "FileScan" in line][0]
    assert "PartitionFilters: [" in scan and "start_date" in scan.split("PartitionFilters: [")[1].split("]")[0]
    assert part.select("start_date").distinct().count() <= 1


def test_marts_do_not_depend_on_partitioning(spark, sf001):
    stored = spark.read.parquet(os.path.join(sf001, "stored_sessions.parquet"))
    assert rows_of(marts.user_activity(stored)) == rows_of(marts.user_activity(stored.repartition(3, "user_id")))
    assert rows_of(marts.page_action_popularity(stored)) == rows_of(
        marts.page_action_popularity(stored.repartition(5)))


def test_hot_session_holding_a_third_of_documents(spark, sf0001):
    docs = spark.read.parquet(os.path.join(sf0001, "session_docs.parquet"))
    n = docs.count()
    # Made-up hot session: copies of one valid document, one third of the input, with rising ends.
    base = sessions.valid_documents(docs).select(*docs.columns).orderBy("doc_seq").limit(1)
    hot = (base.drop("doc_seq", "end_time", "doc_id").select("*", F.explode(F.sequence(F.lit(0).cast("long"),
                                                                                      F.lit(n // 2 - 1).cast("long"))).alias("id"))
           .withColumn("doc_seq", F.col("id") + F.lit(10_000_000))
           .withColumn("doc_id", F.concat(F.lit("hot"), F.col("id").cast("string")))
           .withColumn("end_time", F.date_format(F.expr("timestamp'2025-06-01 00:00:00' + make_interval(0,0,0,0,0,0,id)"),
                                                 "yyyy-MM-dd'T'HH:mm:ss'Z'"))
           .select(*docs.columns))
    mixed = docs.unionByName(hot).repartition(8)
    clean = {r["session_id"]: r for r in sessions.clean_sessions(mixed).collect()}
    sid = base.first()["session_id"].strip()
    assert clean[sid]["end_time"] == dt.datetime(2025, 6, 1) + dt.timedelta(seconds=n // 2 - 1)
    assert len(clean) == sessions.clean_sessions(docs).count()


def test_load_rewrites_only_touched_date_partitions(spark, sf0001, tmp_path):
    runtime.configure(spark)
    wh = SessionWarehouse(spark, str(tmp_path / "wh"))
    wh.seed(spark.read.parquet(os.path.join(sf0001, "stored_sessions.parquet")))

    def files():
        out = {}
        for d in os.listdir(wh.table_path):
            if d.startswith("start_date="):
                out[d] = sorted(f for f in os.listdir(os.path.join(wh.table_path, d)) if f.endswith(".parquet"))
        return out

    before = files()
    docs = spark.read.parquet(os.path.join(sf0001, "session_docs.parquet"))
    # Only documents of January reach this load, so later dates stay untouched.
    batch_docs = docs.filter(F.col("start_time").startswith("2025-01"))
    touched = {f"start_date={r[0]}" for r in wh.load(batch_docs, dt.datetime(2025, 7, 1)).collect()}
    after = files()
    assert touched and set(before) - touched
    for d in set(before) - touched:
        assert after[d] == before[d]
    for d in touched & set(before):
        assert after[d] != before[d]


def test_popularity_deals_out_sessions_before_it_pairs_items_with_users(spark, sf001):
    runtime.configure(spark)
    stored = spark.read.parquet(os.path.join(sf001, "stored_sessions.parquet")).coalesce(1)
    plan = _plan(marts.page_action_popularity(stored))
    assert "REBALANCE_PARTITIONS_BY_COL" in plan.split("Generate inline")[1]
