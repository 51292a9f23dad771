"""Topic jobs against expected-result SQL, plus decoding of made-up records."""

import json

import pytest
from pyspark.sql import functions as F

from driftwood.jobs import topics as jobs
from driftwood.jobs import topics_sql as sql
from driftwood.plans import topics
from tests.oracle import assert_same, duck, rows_of

CASES = {
    "topic_events_readback": sql.TOPIC_EVENTS_READBACK_SQL,
    "topic_raw_lines": sql.TOPIC_RAW_LINES_SQL,
    "topic_bad_records": sql.TOPIC_BAD_RECORDS_SQL,
    "latest_topic_events": sql.LATEST_TOPIC_EVENTS_SQL,
    "events_by_course": sql.EVENTS_BY_COURSE_SQL,
    "publish_raw_lines": sql.PUBLISH_RAW_LINES_SQL,
}


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_expected_sql(spark, sf001, con, name):
    assert_same(getattr(jobs, name)(spark, sf001), con, CASES[name])


def test_republished_values_parse_to_events(spark, sf001, con):
    got = sorted((r["key"], json.dumps(json.loads(r["value"]), sort_keys=True))
                 for r in jobs.republish_clean_events(spark, sf001).collect())
    want = sorted((k, json.dumps(json.loads(v), sort_keys=True))
                  for k, v in con.sql(sql.REPUBLISH_CLEAN_EVENTS_SQL).fetchall())
    assert got == want


def test_readback_is_ordered_by_event_id(spark, sf001):
    ids = [r["event_id"] for r in jobs.topic_events_readback(spark, sf001).collect()]
    present = [i for i in ids if i is not None]
    assert present == sorted(present)


def _records(spark, values):
    rows = [(None if v is None else b"k", None if v is None else v.encode(), "t", 0, i)
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset bigint") \
        .selectExpr("*", "timestamp'2025-01-01 00:00:00' as timestamp", "0 as timestampType")


def test_decoding_rules(spark):
    # Made-up topic values covering each decoding rule.
    values = [
        '{"event_id": 1, "student": "a", "course": "C", "score": 5, "event_time": "2025-01-01T00:00:00Z"}',
        '{"event_id": 2, "student": "a", "course": "C", "score": "5", "event_time": "2025-01-01T00:00:00Z"}',
        '{"event_id": 3, "student": 7, "course": "C", "score": 5, "event_time": "2025-01-01T00:00:60Z"}',
        '{"event_id": 4, "student": "a"',
        "not json at all",
        "",
        None,
        "[1, 2]",
        '{"student": "a", "course": "C", "score": 5, "event_time": "2025-01-01T00:00:00Z", "extra": 1}',
        '{"event_id": 5, "student": "a", "course": "C", "score": 5, "event_time": "2025-01-01T00:00:60Z"}',
    ]
    recs = _records(spark, values)
    dec = {r["offset"]: r for r in topics.decode_events(recs, keep=("offset",)).collect()}
    assert dec[0]["score"] == 5 and dec[1]["score"] is None and dec[1]["event_id"] == 2
    assert dec[2]["student"] is None and dec[2]["course"] == "C"
    for i in (3, 4, 5, 6, 7):
        assert all(dec[i][f] is None for f in ("event_id", "student", "course", "score", "event_time"))
    assert dec[8]["event_id"] is None and dec[8]["student"] == "a"
    reasons = {r["offset"]: r["reason"] for r in topics.bad_records(recs).collect()}
    assert reasons == {1: "bad_type", 2: "bad_type", 3: "not_json", 4: "not_json", 5: "null_value",
                       6: "null_value", 7: "not_json", 8: "missing_field", 9: "bad_time"}


def test_published_events_read_back_through_the_decoder(spark, sf001, tmp_path):
    from driftwood.sinks.topics import publish_recorded
    recs = spark.read.parquet(f"{sf001}/topic_records.parquet")
    good = topics.good_events(recs)
    path = str(tmp_path / "clean-events")
    publish_recorded(topics.keyed_json_messages(good), path)
    # The recorded topic holds only key and value; the other topic columns are filled for the reader.
    msgs = spark.read.parquet(path).selectExpr("key", "value", "'clean' as topic", "0 as partition",
                                               "0L as offset", "current_timestamp() as timestamp",
                                               "0 as timestampType")
    back = topics.decode_events(msgs)
    assert rows_of(back.drop("kafka_key")) == rows_of(good.drop("kafka_key"))
    assert back.filter("kafka_key <> cast(event_id as string)").count() == 0
    assert topics.bad_records(msgs).count() == 0


def test_values_are_parsed_as_often_with_a_filter_on_their_reason_as_without(spark, sf001):
    recs = spark.read.parquet(f"{sf001}/topic_records.parquet")
    times = {name: plan(recs)._jdf.queryExecution().optimizedPlan().toString().count("parseJson")
             for name, plan in [("all", topics.decode_events), ("good", topics.good_events), ("bad", topics.bad_records)]}
    assert times["all"] > 0 and times["good"] == times["bad"] == times["all"]


def test_a_record_is_judged_by_its_decoded_fields(spark, sf001):
    recs = spark.read.parquet(f"{sf001}/topic_records.parquet")
    for judged in (topics.good_events(recs), topics.bad_records(recs)):
        plan = judged._jdf.queryExecution().optimizedPlan().toString()
        assert [plan.count(f"$.{name}, {kind}") for name, kind in [("score", "IntegerType"), ("event_time", "StringType")]] == [1, 1]


def test_odd_records_are_good_or_have_a_reason(spark):
    # Made-up topic values; the first two are the same event, published twice.
    event = '{"event_id": 1, "student": "", "course": "C", "score": -5, "event_time": "2025-01-01T00:00:00.5+02:00"}'
    values = [
        event,
        event,
        event + " {}",
        "{}",
        event.replace('"C"', "null"),
        event.replace('"C"', '["C"]'),
        event.replace("-5", "5.0"),
        event.replace("-5", "3000000000"),
        event.replace('"C"', "7").replace("-5", "null"),
        event.replace("2025-01-01", "2025-02-30"),
        event.replace("+02:00", ""),
    ]
    recs = _records(spark, values).withColumn("key", F.lit(None).cast("binary"))
    good = [tuple(row) for row in topics.good_events(recs).collect()]
    assert good == [(None, 1, "", "C", -5, "2025-01-01T00:00:00.5+02:00")] * 2
    assert [row["reason"] for row in topics.bad_records(recs).orderBy("offset").collect()] == [
        "not_json", "missing_field", "missing_field", "bad_type", "bad_type", "bad_type", "missing_field", "bad_time",
        "bad_time"]


def test_results_parse_a_record_once_and_pass_over_its_bad_versions(spark, sf001):
    recs = spark.read.parquet(f"{sf001}/topic_records.parquet")
    plans = [plan(recs)._jdf.queryExecution().optimizedPlan().toString() for plan in (topics.decode_events, topics.student_results)]
    assert plans[0].count("parseJson") == plans[1].count("parseJson") > 0

    # Made-up topic values: the last version of the event, with the highest offset, has no score.
    event = '{"event_id": 1, "student": "a", "course": "C", "score": 5, "event_time": "2025-01-01T00:00:00Z"}'
    versions = _records(spark, [event, event.replace("5,", "7,"), event.replace("5,", "null,"), None])
    assert [tuple(row)[:6] for row in topics.student_results(versions).collect()] == [("a", "C", 1, 7, 7, 7)]
