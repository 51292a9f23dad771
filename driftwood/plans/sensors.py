"""Temperature readings: cleaning, percentile band, daily statistics, extreme days.

The log is read as text (every field a string, as from CSV). A reading is
kept when it is indoor, has a readable time and number, and lies strictly
inside the global 5th to 95th percentile band of those readings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from driftwood.functions.numeric import parse_decimal_number
from driftwood.functions.timefmt import parse_with_formats
from driftwood.operators.quantiles import approx_quantiles, exact_quantiles, strictly_between

# Time formats of the log, tried in order.
NOTED_DATE_FORMATS = ["yyyy-MM-dd HH:mm:ss", "dd-MM-yyyy HH:mm"]
INDOOR = "In"
BAND = (0.05, 0.95)
#: Header of the log's CSV files, and the columns it is read into.
LOG_HEADER = ["reading_id", "room_id", "noted_date", "temp", "out/in"]
LOG_COLUMNS = ["reading_id", "room_id", "noted_date", "temp", "out_in"]
CLEAN_COLUMNS = ["reading_id", "room_id", "noted_date", "temp", "out_in", "date"]
DAILY_SCHEMA = "date date, avg_temp double, min_temp double, max_temp double, cnt bigint"


def parsed_indoor(readings: DataFrame, formats: Sequence[str] = NOTED_DATE_FORMATS) -> DataFrame:
    """Indoor rows (``out_in`` exactly 'In') whose time and number parse.

    Adds ``noted_ts`` and replaces ``temp`` by the parsed double.
    """
    return (
        readings.filter(F.col("out_in") == F.lit(INDOOR))
        .withColumn("noted_ts", parse_with_formats(F.col("noted_date"), formats))
        .withColumn("temp", parse_decimal_number(F.col("temp")))
        .dropna(subset=["noted_ts", "temp"])
    )


def temp_band(parsed: DataFrame) -> DataFrame:
    """One row: ``n``, ``p5`` and ``p95`` of the parsed indoor temperatures."""
    q = exact_quantiles(parsed, "temp", BAND)
    return q.select("n", F.col("q_0").alias("p5"), F.col("q_1").alias("p95"))


def in_band(parsed: DataFrame, band: DataFrame) -> DataFrame:
    return strictly_between(parsed, "temp", band, "p5", "p95")


def to_clean_rows(rows: DataFrame) -> DataFrame:
    """Output shape: ``noted_date`` rewritten as yyyy-MM-dd, ``date`` added."""
    return rows.select(
        "reading_id",
        "room_id",
        F.date_format("noted_ts", "yyyy-MM-dd").alias("noted_date"),
        "temp",
        "out_in",
        F.to_date("noted_ts").alias("date"),
    )


def clean_readings(readings: DataFrame, formats: Sequence[str] = NOTED_DATE_FORMATS, band: DataFrame | None = None) -> DataFrame:
    """Indoor, parseable, in-band readings; repeats kept. ``band`` is :func:`temp_band` of them, if known."""
    parsed = parsed_indoor(readings, formats)
    return to_clean_rows(in_band(parsed, band or temp_band(parsed)))


def daily_stats(clean: DataFrame) -> DataFrame:
    """Per date: unrounded mean, extremes and count of temperatures.

    The mean comes from an exact decimal sum, so equal means are equal numbers
    whatever the order of the rows; readings that have more than six decimals
    or are too large for one are averaged as doubles.
    """
    exact = F.col("temp").try_cast("decimal(18,6)")
    mean = (F.sum(exact).cast("decimal(24,6)") / F.count("temp").cast("decimal(20,0)")).cast("double")
    return clean.groupBy("date").agg(
        F.when(F.count_if(exact.cast("double") == F.col("temp")) == F.count("temp"), mean).otherwise(F.avg("temp")).alias("avg_temp"),
        F.min("temp").alias("min_temp"),
        F.max("temp").alias("max_temp"),
        F.count(F.lit(1)).alias("cnt"),
    )


def extreme_days(daily: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` hottest and ``k`` coldest days by mean, tagged and ranked.

    Equal means rank the earlier date first; with fewer than ``k`` days both
    lists hold every day. Each list is a top-k, which Spark plans as a
    per-task top-k followed by one small merge.
    """
    def top(kind: str, order) -> DataFrame:
        w = Window.orderBy(order, F.col("date").asc())
        return (
            daily.orderBy(order, F.col("date").asc())
            .limit(k)
            .withColumn("rank", F.row_number().over(w).cast("int"))
            .select(F.lit(kind).alias("kind"), "rank", "date", "avg_temp", "min_temp", "max_temp", "cnt")
        )

    return top("hot", F.col("avg_temp").desc()).unionByName(top("cold", F.col("avg_temp").asc()))


def stage_counts(readings: DataFrame, formats: Sequence[str] = NOTED_DATE_FORMATS, band: DataFrame | None = None) -> DataFrame:
    """Rows left after each cleaning step: total, indoor, parsed, in band.

    One pass over the log counts every stage, after one small aggregation
    for the band bounds.
    """
    indoor = F.coalesce(F.col("out_in") == F.lit(INDOOR), F.lit(False))
    temp = parse_decimal_number(F.col("temp"))
    parsed = indoor & parse_with_formats(F.col("noted_date"), formats).isNotNull() & temp.isNotNull()
    band = band or temp_band(parsed_indoor(readings, formats))
    p5, p95 = band.select("p5", "p95").first()
    inside = parsed & (temp > F.lit(p5)) & (temp < F.lit(p95))
    return readings.agg(
        F.count(F.lit(1)).alias("rows_total"),
        F.count_if(indoor).alias("rows_indoor"),
        F.count_if(parsed).alias("rows_parsed"),
        F.count_if(F.coalesce(inside, F.lit(False))).alias("rows_in_band"),
    )


def approx_band(readings: DataFrame, formats: Sequence[str] = NOTED_DATE_FORMATS,
                accuracy: int = 10_000) -> DataFrame:
    """Sketch-based p5 and p95 (rank error at most n/accuracy) and the exact count inside."""
    parsed = parsed_indoor(readings, formats)
    q = approx_quantiles(parsed, "temp", BAND, accuracy).select(
        "n", F.col("q_0").alias("p5"), F.col("q_1").alias("p95"))
    lo, hi = q.select("p5", "p95").first()
    p5, p95 = F.lit(lo).cast("double"), F.lit(hi).cast("double")
    return parsed.agg(
        F.count(F.lit(1)).alias("n"),
        p5.alias("p5"),
        p95.alias("p95"),
        F.count_if(F.coalesce((F.col("temp") > p5) & (F.col("temp") < p95), F.lit(False))).alias("rows_in_band"),
    )


# Layouts a format guesser tries, month before day when a date is ambiguous.
GUESSABLE_FORMATS = [
    "yyyy-MM-dd HH:mm:ss",
    "yyyy-MM-dd HH:mm",
    "yyyy-MM-dd",
    "MM-dd-yyyy HH:mm:ss",
    "MM-dd-yyyy HH:mm",
    "dd-MM-yyyy HH:mm:ss",
    "dd-MM-yyyy HH:mm",
    "MM/dd/yyyy HH:mm:ss",
    "MM/dd/yyyy HH:mm",
    "dd/MM/yyyy HH:mm:ss",
    "dd/MM/yyyy HH:mm",
]


def guess_date_format(readings: DataFrame) -> str | None:
    """The first layout that reads the log's first ``noted_date``.

    "First" is the non-NULL value with the smallest ``reading_id``, so the
    guess is the same on every run. Only that one value reaches the driver.
    """
    sample = readings.filter(F.col("noted_date").isNotNull()).agg(
        F.min_by("noted_date", "reading_id").alias("v")).first()["v"]
    if sample is None:
        return None
    probe = readings.sparkSession.range(1).select(
        *[F.try_to_timestamp(F.lit(sample), F.lit(fmt)).alias(f"f{i}") for i, fmt in enumerate(GUESSABLE_FORMATS)]
    ).first()
    for i, fmt in enumerate(GUESSABLE_FORMATS):
        if probe[f"f{i}"] is not None:
            return fmt
    return None
