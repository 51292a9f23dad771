"""The session warehouse: a date-partitioned session table and its two marts.

Layout under one root folder::

    stored_sessions/start_date=YYYY-MM-DD/   the session table
    marts/user_activity_daily/activity_date=.../
    marts/page_action_popularity_daily/
    staging/<run>/                            batch and merged rows of a load
    publishes/                                log of started and finished publishes

A load never overwrites files it is still reading: the cleaned batch and
the merged rows of the touched dates are written to a fresh staging folder
first, and only then do they replace the touched date partitions (dynamic
partition overwrite). Partitions of other dates keep their files. The log
names the merged rows before the first partition is replaced. After a stop in
the middle, when a date's old files may be gone and its new ones not yet in
place, the table refuses to be read, and the next load first publishes those
merged rows again. There is one writer at a time.

Besides the session columns the table holds ``load_day``, the day whose documents
wrote a row when missed days were caught up; it is null for rows of other loads.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from driftwood.operators.upsert import upsert
from driftwood import runtime
from driftwood.runtime import remove_staging
from driftwood.plans import marts, sessions
from driftwood.sinks.tables import (
    conform,
    partition_values,
    read_partitioned,
    read_partitions,
    replace_table,
    write_partitioned,
)


class EmptySourceError(RuntimeError):
    """The source collection holds no documents."""


class UnfinishedPublishError(RuntimeError):
    """A load stopped while it replaced partitions; the next load completes them."""


def start_date(c: str = "start_time"):
    return F.to_date(F.col(c))


class SessionWarehouse:
    """A session table partitioned by UTC start date, with its daily marts."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.table_path = f"{self.root}/stored_sessions"
        self.log_path = f"{self.root}/publishes"
        self.activity_path = f"{self.root}/marts/user_activity_daily"
        self.popularity_path = f"{self.root}/marts/page_action_popularity_daily"

    # -- table -----------------------------------------------------------
    def seed(self, stored: DataFrame) -> None:
        """Write ``stored`` as the current table (replacing all partitions)."""
        rows = stored.select(*sessions.STORED_COLUMNS).withColumn("start_date", start_date())
        write_partitioned(rows, self.table_path, ["start_date"], only_touched=False)

    def table(self) -> DataFrame:
        if self.unfinished_publishes():
            raise UnfinishedPublishError(f"{self.table_path}: run finish_publishes or the next load first")
        return self._rows()

    def _rows(self) -> DataFrame:
        """The table's files; those written before ``load_day`` existed read as null there."""
        rows = read_partitioned(self.spark, self.table_path)
        if "load_day" in rows.columns:
            return rows
        schema = StructType([*rows.drop("start_date").schema, StructField("load_day", DateType()), rows.schema["start_date"]])
        return self.spark.read.schema(schema).option("basePath", self.table_path).parquet(self.table_path)

    def rows_per_date(self) -> DataFrame:
        return (
            self.table()
            .groupBy("start_date")
            .agg(F.count(F.lit(1)).alias("rows"))
        )

    def rows_between(self, first: dt.date, last: dt.date) -> DataFrame:
        """Sessions that start on the UTC dates from ``first`` to ``last``; only their partitions are read."""
        return self.table().filter(F.col("start_date").between(first, last))

    def range_read(self, first: dt.date, last: dt.date) -> DataFrame:
        """One row on reading a range of start dates: its sessions, and dates and files read and skipped.

        Files read are those that the rows came from. What was skipped comes from the
        table's file listing, so no file outside the range is opened.
        """
        rows = self.rows_between(first, last)
        read = rows.groupBy("start_date", F.col("_metadata.file_path").alias("file")).count()
        paths = self.table().inputFiles()
        names = (unquote(path).rsplit("start_date=", 1)[-1].split("/")[0] for path in paths)
        skipped = {name for name in names if name[:1].isdigit() and not first <= dt.date.fromisoformat(name) <= last}
        return read.agg(
            F.coalesce(F.sum("count"), F.lit(0)).alias("sessions"),
            F.count_distinct("start_date").alias("dates_read"),
            F.lit(len(skipped)).cast("bigint").alias("dates_skipped"),
            F.count(F.lit(1)).alias("files_read"),
            (F.lit(len(paths)) - F.count(F.lit(1))).cast("bigint").alias("files_skipped"),
        )

    def stage_batch(self, docs: DataFrame, staging: str, clean: Callable[[DataFrame], DataFrame] = sessions.clean_sessions) -> DataFrame:
        """Clean ``docs`` into the load's batch, materialized under ``staging``."""
        batch = clean(docs).withColumn("start_date", start_date())
        batch.write.parquet(f"{staging}/batch")
        return self.spark.read.parquet(f"{staging}/batch")

    def stage_merge(self, batch: DataFrame, clock: dt.datetime, staging: str,
                    dates: list | None = None) -> DataFrame:
        """Merged rows of every date the batch touches, materialized under ``staging``.

        Only the touched date partitions of the table are read.
        """
        dates = partition_values(batch, "start_date") if dates is None else dates
        current = self._rows().filter(F.col("start_date").isin(dates))
        if "load_day" not in batch.columns:
            batch = batch.withColumn("load_day", F.lit(None).cast("date"))
        merged = upsert(
            current.select(*sessions.STORED_COLUMNS, "load_day", "start_date"),
            batch,
            sessions.UPSERT_KEYS,
            stamp={"loaded_at": F.lit(clock).cast("timestamp")},
        )
        merged.write.parquet(f"{staging}/merged")
        return self.spark.read.parquet(f"{staging}/merged")

    def publish(self, merged: DataFrame) -> None:
        """Replace the partitions ``merged`` holds rows for."""
        write_partitioned(merged, self.table_path, ["start_date"], only_touched=True)

    def log_publish(self, merged_path: str, done: bool) -> None:
        """Record that the merged rows at ``merged_path`` start to be, or have been, published."""
        row = self.spark.createDataFrame([(merged_path, done)], "merged_path string, done boolean")
        row.coalesce(1).write.mode("append").parquet(self.log_path)

    def unfinished_publishes(self) -> list[str]:
        """Where the merged rows of publishes lie that started and did not finish."""
        try:
            log = self.spark.read.schema("merged_path string, done boolean").parquet(self.log_path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return []
        open_ones = log.groupBy("merged_path").agg(F.bool_or("done").alias("done")).filter("NOT done")
        return [r["merged_path"] for r in open_ones.collect()]

    def finish_publishes(self) -> None:
        """Publish again what an earlier load left half published."""
        for merged_path in self.unfinished_publishes():
            self.publish(self.spark.read.parquet(merged_path))
            self.log_publish(merged_path, done=True)

    def load(self, docs: DataFrame, clock: dt.datetime, strict: bool = False) -> DataFrame:
        """Upsert the cleaned documents on (session_id, start_time).

        Fails before loading when ``docs`` is empty. Touched and inserted
        rows get ``loaded_at = clock``; nothing is deleted; an empty batch
        changes nothing. With ``strict``, a single time text that does not
        parse fails the load before anything is written. Returns the touched
        start dates.
        """
        if docs.isEmpty():
            raise EmptySourceError("session documents are empty; nothing to load")
        if strict:
            sessions.require_parseable_times(docs)
        with runtime.small_parts(self.spark):
            return self._load(docs, clock, sessions.clean_sessions)

    def catch_up(self, docs: DataFrame, clock: dt.datetime) -> DataFrame:
        """Apply the documents of missed days as if each day had been loaded in turn.

        The outcome of all those loads is worked out first, so each start date
        that the documents fall on is read and rewritten once, not once a day.
        Days may be caught up in one run or in several, the earlier ones first,
        with the same result. Returns the touched start dates.
        """
        with runtime.small_parts(self.spark):
            return self._load(docs, clock, sessions.daily_sessions)

    def _load(self, docs: DataFrame, clock: dt.datetime, clean: Callable[[DataFrame], DataFrame]) -> DataFrame:
        self.finish_publishes()
        staging = f"{self.root}/staging/{uuid.uuid4().hex}"
        # One row per key by construction, so the upsert key is unique.
        batch = self.stage_batch(docs, staging, clean)
        dates = partition_values(batch, "start_date")
        if dates:
            merged = self.stage_merge(batch, clock, staging, dates)
            self.log_publish(f"{staging}/merged", done=False)
            self.publish(merged)
            self.log_publish(f"{staging}/merged", done=True)
        remove_staging(self.spark, staging)
        return self.spark.createDataFrame([(d,) for d in dates], "start_date date")

    # -- marts -----------------------------------------------------------
    def build_activity_mart(self) -> DataFrame:
        """Rebuild the user activity mart over the whole table (static overwrite)."""
        mart = conform(marts.user_activity(self.table()), marts.ACTIVITY_SCHEMA)
        with runtime.small_parts(self.spark):
            write_partitioned(mart, self.activity_path, ["activity_date"], only_touched=False)
        return self.activity_mart()

    def activity_mart(self) -> DataFrame:
        return conform(read_partitioned(self.spark, self.activity_path), marts.ACTIVITY_SCHEMA)

    def refresh_activity_dates(self, touched: DataFrame) -> DataFrame:
        """Recompute the activity mart only for the ``touched`` dates.

        The table is read for those dates only (partition pruning), and only
        their mart partitions are replaced; a user left without sessions on
        a touched date loses that row with the partition rewrite.
        """
        dates = partition_values(touched, "start_date")
        rows = read_partitions(self.spark, self.table_path, "start_date", dates)
        mart = conform(marts.user_activity(rows), marts.ACTIVITY_SCHEMA)
        write_partitioned(mart, self.activity_path, ["activity_date"], only_touched=True)
        return self.activity_mart()

    def build_popularity_mart(self) -> DataFrame:
        mart = marts.page_action_popularity(self.table())
        with runtime.small_parts(self.spark):
            return replace_table(mart, self.popularity_path, marts.POPULARITY_SCHEMA)

    def run(self, docs: DataFrame, clock: dt.datetime) -> tuple[DataFrame, DataFrame]:
        """Check the source, load, then rebuild both marts over the loaded table."""
        self.load(docs, clock)
        return self.build_activity_mart(), self.build_popularity_mart()

    # -- reporting -------------------------------------------------------
    @staticmethod
    def load_counts(docs: DataFrame, stored: DataFrame) -> DataFrame:
        """Counts of one load: documents read, valid, kept; rows inserted, updated, untouched."""
        spark = docs.sparkSession
        annotated = sessions.annotate_documents(docs)
        doc_counts = annotated.agg(
            F.count(F.lit(1)).alias("docs_read"),
            F.count_if(F.col("reject_reason").isNull()).alias("docs_valid"),
        ).first()
        staging = f"{runtime.run_dir(spark, 'session_load_counts')}/batch_keys"
        batch_keys = runtime.cut_lineage(sessions.clean_sessions(docs).select(*sessions.UPSERT_KEYS), staging)
        stored_keys = stored.select(*sessions.UPSERT_KEYS).withColumn("_stored", F.lit(True))
        flagged = batch_keys.join(stored_keys, sessions.UPSERT_KEYS, "left").agg(
            F.count(F.lit(1)).alias("kept"),
            F.count_if(F.col("_stored").isNull()).alias("inserted"),
        ).first()
        untouched = stored.select(*sessions.UPSERT_KEYS).join(
            batch_keys, sessions.UPSERT_KEYS, "left_anti").count()
        remove_staging(spark, staging)
        row = (
            doc_counts["docs_read"], doc_counts["docs_valid"], flagged["kept"],
            flagged["inserted"], flagged["kept"] - flagged["inserted"], untouched,
        )
        return spark.createDataFrame(
            [row],
            "docs_read bigint, docs_valid bigint, sessions_kept bigint, "
            "rows_inserted bigint, rows_updated bigint, rows_untouched bigint",
        )
