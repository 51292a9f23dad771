"""Missed session days: one run, several runs and a load per day give the same table."""

import datetime as dt
import os

from pyspark.sql import functions as F

from driftwood.plans import sessions
from driftwood.plans.warehouse import SessionWarehouse
from tests.oracle import rows_of

CLOCK = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)


def _files(root):
    return {os.path.join(folder, name) for folder, _, names in os.walk(f"{root}/stored_sessions") for name in names if name.endswith(".parquet")}


def test_days_in_one_run_in_two_and_one_by_one(spark, sf0001, tmp_path):
    stored = spark.read.parquet(f"{sf0001}/stored_sessions.parquet").filter("start_time < '2025-01-20'")
    docs = spark.read.parquet(f"{sf0001}/session_docs.parquet").filter("ingested_at < '2025-01-07'")
    day = F.to_date("ingested_at")
    days = sorted(row[0] for row in docs.select(day).distinct().collect())
    assert len(days) >= 4
    results = {}
    for name, groups in {"one": [days], "two": [days[:2], days[2:]], "daily": [[own] for own in days]}.items():
        wh = SessionWarehouse(spark, str(tmp_path / name))
        wh.seed(stored)
        for group in groups:
            batch = docs.filter(day.isin(group))
            wh.load(batch, CLOCK) if name == "daily" else wh.catch_up(batch, CLOCK)
        results[name] = wh
    columns = sessions.SESSION_COLUMNS
    one = results["one"].table()
    assert rows_of(one.select(*columns)) == rows_of(results["daily"].table().select(*columns))
    assert rows_of(one.select(*columns, "load_day")) == rows_of(results["two"].table().select(*columns, "load_day"))
    assert one.filter("load_day IS NULL AND loaded_at = '2025-07-01'").isEmpty()


def test_one_day_rewrites_only_its_dates(spark, sf0001, tmp_path):
    wh = SessionWarehouse(spark, str(tmp_path))
    wh.seed(spark.read.parquet(f"{sf0001}/stored_sessions.parquet"))
    before = _files(tmp_path)
    docs = spark.read.parquet(f"{sf0001}/session_docs.parquet").filter("to_date(ingested_at) = '2025-02-03'")
    touched = {str(row[0]) for row in wh.catch_up(docs, CLOCK).collect()}
    after = _files(tmp_path)
    changed = {path.split("start_date=")[1].split("/")[0] for path in before ^ after}
    assert changed == touched and len(touched) < 30 and len(before & after) > 30
