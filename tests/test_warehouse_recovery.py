"""Loads that stop half-way or are refused, and the purchase funnel, on rows made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from driftwood.jobs import sessions as jobs
from driftwood.plans import marts, sessions
from driftwood.plans.warehouse import SessionWarehouse, UnfinishedPublishError

CLOCK = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)


def test_stop_between_removing_and_writing_a_date_loses_no_row(spark, sf0001, tmp_path):
    stored = spark.read.parquet(f"{sf0001}/stored_sessions.parquet")
    docs = spark.read.parquet(f"{sf0001}/session_docs.parquet")
    whole = SessionWarehouse(spark, str(tmp_path / "whole"))
    whole.seed(stored)
    whole.load(docs, CLOCK)

    stopped = SessionWarehouse(spark, str(tmp_path / "stopped"))
    stopped.seed(stored)
    staging = f"{stopped.root}/staging/first"
    merged = stopped.stage_merge(stopped.stage_batch(docs, staging), CLOCK, staging)
    stopped.log_publish(f"{staging}/merged", done=False)
    start = F.to_date("start_time")
    lost = stored.join(merged.select("start_date"), start == F.col("start_date")).agg(F.min("start_date")).first()[0]
    stopped.seed(stored.filter(start != lost))
    with pytest.raises(UnfinishedPublishError):
        stopped.table()

    stopped.load(docs, CLOCK)
    columns = sessions.STORED_COLUMNS
    assert stopped.table().count() == whole.table().count()
    assert stopped.table().select(*columns).exceptAll(whole.table().select(*columns)).isEmpty()


def test_strict_load(spark, sf0001, tmp_path):
    docs = spark.read.parquet(f"{sf0001}/session_docs.parquet")
    stored = spark.read.parquet(f"{sf0001}/stored_sessions.parquet")
    bad = sessions.unparseable_times(docs)
    assert bad.count() > 0
    refused = jobs.strict_session_load(spark, sf0001).first()
    assert tuple(refused) == (bad.count(), False, 0, stored.count())
    wh = SessionWarehouse(spark, str(tmp_path / "strict"))
    with pytest.raises(sessions.UnparseableTimeError):
        wh.load(docs, CLOCK, strict=True)
    assert not (tmp_path / "strict").exists()

    docs.join(bad.select("doc_id").distinct(), "doc_id", "left_anti").write.parquet(str(tmp_path / "session_docs.parquet"))
    stored.write.parquet(str(tmp_path / "stored_sessions.parquet"))
    counts = jobs.session_load_counts(spark, str(tmp_path)).first()
    loaded = jobs.strict_session_load(spark, str(tmp_path)).first()
    assert tuple(loaded) == (0, True, counts["sessions_kept"], stored.count() + counts["rows_inserted"])


def test_purchase_funnel(spark):
    day = dt.datetime(2025, 1, 1, 12)
    visits = [
        None, [], ["/pay"], ["/browse", None, "/browse"], ["/item/1", "/browse"],
        ["/browse", "/x", "/item/1", "/pay", "/basket"], ["/browse", "/item/2", "/basket", "/y", "/pay"],
    ]
    rows = spark.createDataFrame([(day, v) for v in visits], "start_time timestamp, pages_visited array<string>")
    assert tuple(marts.purchase_funnel(rows).first())[1:] == (7, 4, 2, 2, 1)
