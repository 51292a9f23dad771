"""Temperature log jobs against expected-result SQL, plus the band and ranking rules."""

import pytest
from pyspark.sql import functions as F

from driftwood.jobs import sensors as jobs
from driftwood.jobs import sensors_sql as sql
from driftwood.plans import sensors
from tests.oracle import assert_same, duck

CASES = {
    "clean_sensor_readings": sql.CLEAN_SENSOR_READINGS_SQL,
    "sensor_temp_percentiles": sql.SENSOR_TEMP_PERCENTILES_SQL,
    "sensor_daily_stats": sql.SENSOR_DAILY_STATS_SQL,
    "sensor_extreme_days": sql.SENSOR_EXTREME_DAYS_SQL,
    "sensor_stage_counts": sql.SENSOR_STAGE_COUNTS_SQL,
}


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_expected_sql(spark, sf001, con, name):
    assert_same(getattr(jobs, name)(spark, sf001), con, CASES[name])


def _log(spark, rows):
    return spark.createDataFrame(rows, "reading_id string, room_id string, noted_date string, temp string, "
                                       "out_in string")


def test_boundary_band_and_extremes(spark):
    # 21 indoor readings 1..21, three per day, plus rows that must go first.
    rows = [(f"r{i}", "room", f"2025-03-{(i - 1) // 3 + 1:02d} 10:00:00", str(i), "In") for i in range(1, 22)]
    rows += [("x1", "room", "2025-03-01 10:00:00", "100", "Out"), ("x2", "room", "2025-03-01 10:00:00", "100", "in"),
             ("x3", "room", "31-02-2025 10:00", "100", "In"), ("x4", "room", "2025-03-01 10:00:00", "err", "In"),
             ("x5", "room", "2025-03-01 10:00:00", "NaN", "In")]
    log = _log(spark, rows)
    band = sensors.temp_band(sensors.parsed_indoor(log)).first()
    assert (band["n"], band["p5"], band["p95"]) == (21, 2.0, 20.0)
    clean = sensors.clean_readings(log)
    assert sorted(r["temp"] for r in clean.collect()) == [float(t) for t in range(3, 20)]
    daily = {r["date"].day: r["avg_temp"] for r in sensors.daily_stats(clean).collect()}
    assert daily == {1: 3.0, 2: 5.0, 3: 8.0, 4: 11.0, 5: 14.0, 6: 17.0, 7: 19.0}
    ext = sensors.extreme_days(sensors.daily_stats(clean)).collect()
    hot = [r["date"].day for r in sorted((r for r in ext if r["kind"] == "hot"), key=lambda r: r["rank"])]
    cold = [r["date"].day for r in sorted((r for r in ext if r["kind"] == "cold"), key=lambda r: r["rank"])]
    assert hot == [7, 6, 5, 4, 3] and cold == [1, 2, 3, 4, 5]
    counts = sensors.stage_counts(log).first()
    assert tuple(counts) == (26, 24, 21, 17)


def test_constant_column_leaves_no_rows(spark):
    log = _log(spark, [(f"r{i}", "room", "2025-03-01 10:00:00", "5", "In") for i in range(10)])
    assert sensors.clean_readings(log).count() == 0


def test_fifth_place_tie_goes_to_earlier_date(spark):
    daily = spark.createDataFrame(
        [(f"2025-03-0{d}", float(v)) for d, v in [(1, 9), (2, 8), (3, 7), (4, 6), (5, 5), (6, 5), (7, 1)]],
        "date string, avg_temp double").selectExpr("to_date(date) as date", "avg_temp", "avg_temp as min_temp",
                                                   "avg_temp as max_temp", "1L as cnt")
    hot = [r for r in sensors.extreme_days(daily).collect() if r["kind"] == "hot"]
    assert [r["date"].day for r in sorted(hot, key=lambda r: r["rank"])] == [1, 2, 3, 4, 5]


def test_approx_band_rank_error(spark, sf001):
    got = jobs.approx_sensor_band(spark, sf001).first()
    temps = sorted(r["temp"] for r in sensors.parsed_indoor(
        spark.read.parquet(f"{sf001}/sensor_readings.parquet")).select("temp").collect())
    n = len(temps)
    assert got["n"] == n
    for q, v in [(0.05, got["p5"]), (0.95, got["p95"])]:
        target = q * (n - 1)
        ranks = [i for i, t in enumerate(temps) if t == v]
        assert ranks and min(abs(i - target) for i in ranks) <= 0.005 * n
    assert got["rows_in_band"] == sum(1 for t in temps if got["p5"] < t < got["p95"])


def test_guessed_dates_reads_month_first(spark):
    # Made-up log whose first date is ambiguous, so month-first wins.
    log = _log(spark, [("a1", "r", "01-02-2025 10:00", "1", "In"), ("a2", "r", "03-04-2025 10:00", "2", "In")])
    assert sensors.guess_date_format(log) == "MM-dd-yyyy HH:mm"


def test_log_without_a_known_date_layout_has_no_clean_rows(spark, tmp_path):
    # Made-up log whose dates fit no layout that is tried.
    _log(spark, [("a1", "r", "soon", "1", "In"), ("a2", "r", "later", "2", "In")]).write.parquet(str(tmp_path / "sensor_readings.parquet"))
    assert jobs.sensor_readings_guessed_dates(spark, str(tmp_path)).count() == 0


def test_equal_neighbours_are_the_bound_itself(spark):
    from driftwood.operators import quantiles

    # Made-up readings: 60 of 103 are the 5th percentile and must not count as above it.
    values = [18.7] * 60 + [19.0 + i / 10 for i in range(37)] + [30.0] * 6
    df = spark.createDataFrame([(v,) for v in values], "temp double")
    bounds = quantiles.exact_quantiles(df, "temp", [0.05, 0.95])
    assert bounds.first()["q_0"] == 18.7
    assert quantiles.strictly_between(df, "temp", bounds, "q_0", "q_1").count() == 37


def test_equal_means_rank_the_earlier_day_first(spark):
    from driftwood.plans import sensors

    # Made-up days whose means are equal although sums of doubles differ.
    rows = [("2025-01-01", t) for t in (0.3, 0.2, 0.1)] + [("2025-01-02", t) for t in (0.1, 0.2, 0.3)] + [("2025-01-03", 0.2)]
    days = spark.createDataFrame(rows, "date string, temp double").coalesce(1)
    ranked = sensors.extreme_days(sensors.daily_stats(days), 3).filter("kind = 'hot'").orderBy("rank")
    assert [row["date"] for row in ranked.collect()] == ["2025-01-01", "2025-01-02", "2025-01-03"]


def test_quantiles_of_nothing_are_null(spark):
    from driftwood.operators import quantiles
    df = spark.createDataFrame([], "temp double")
    row = quantiles.exact_quantiles(df, "temp", [0.05, 0.95]).first()
    assert row["n"] == 0 and row["q_0"] is None and row["q_1"] is None
