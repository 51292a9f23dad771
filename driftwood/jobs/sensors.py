"""Temperature log jobs: cleaning, band, daily statistics and extreme days."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood import runtime
from driftwood.plans import sensors
from driftwood.sinks.csv import read_csv_text, write_csv

log = logging.getLogger(__name__)


def _readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runtime.read_table(runtime.configure(spark), tables_dir, "sensor_readings")


def clean_sensor_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Indoor, parseable, in-band readings, written as CSV with a header."""
    clean = sensors.clean_readings(_readings(spark, tables_dir))
    path = f"{runtime.run_dir(spark, 'clean_sensor_readings')}/clean_readings.csv"
    staged = runtime.cut_lineage(clean, f"{path}.parquet")
    write_csv(staged, path, header_when_empty=True)
    return staged


def sensor_temp_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact interpolated 5th and 95th percentiles of parsed indoor temperatures."""
    return sensors.temp_band(sensors.parsed_indoor(_readings(spark, tables_dir)))


def sensor_daily_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, extremes and count of cleaned temperatures per day."""
    return sensors.daily_stats(sensors.clean_readings(_readings(spark, tables_dir)))


def sensor_extreme_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five hottest and five coldest days by mean cleaned temperature."""
    return sensors.extreme_days(sensors.daily_stats(sensors.clean_readings(_readings(spark, tables_dir))))


def sensor_stage_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows remaining after each cleaning step, for the run log."""
    return sensors.stage_counts(_readings(spark, tables_dir))


def approx_sensor_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based percentile band with the exact count of rows inside it."""
    return sensors.approx_band(_readings(spark, tables_dir))


def sensor_readings_guessed_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the log with the date format guessed from the data, as the original job did.

    The format is inferred once from the first non-NULL ``noted_date`` in
    log order, trying the layouts a month-first guesser would; rows that do
    not fit that format become unreadable and are dropped.
    """
    readings = _readings(spark, tables_dir)
    fmt = sensors.guess_date_format(readings)
    return sensors.clean_readings(readings, [fmt] if fmt else [])


def clean_log_files(spark: SparkSession, log_dir: str, line_end: str | None = None) -> DataFrame:
    """Clean the temperature log kept as CSV files in ``log_dir``, write it as CSV and log the extreme days.

    Empty fields are NULL. The files are read once; ``line_end`` is what ends their
    lines, needed only where fields hold line breaks of another kind.
    """
    runtime.configure(spark)
    folder = runtime.run_dir(spark, "clean_log_files")
    fields = read_csv_text(spark, log_dir, sensors.LOG_HEADER, line_end)
    named = [F.nullif(F.col(f"`{name}`"), F.lit("")).alias(column) for name, column in zip(sensors.LOG_HEADER, sensors.LOG_COLUMNS, strict=True)]
    readings = runtime.cut_lineage(fields.select(*named), f"{folder}/readings")
    band = sensors.temp_band(sensors.parsed_indoor(readings))
    log.info("rows left after each step: %s", sensors.stage_counts(readings, band=band).first().asDict())
    clean = runtime.cut_lineage(sensors.clean_readings(readings, band=band), f"{folder}/clean")
    write_csv(clean, f"{folder}/clean_readings.csv", header_when_empty=True)
    for day in sensors.extreme_days(sensors.daily_stats(clean)).orderBy("kind", "rank").collect():
        log.info("%s day %d: %s, mean %s", day["kind"], day["rank"], day["date"], day["avg_temp"])
    return clean
