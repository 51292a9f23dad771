"""Intermediate tables in the shared folder of the session."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from driftwood.runtime import remove_staging, run_dir

_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Scratch:
    """Tables of one run under the shared root; each is written once and read back.

    Later steps then start from the written files, also after lost executors.
    """

    def __init__(self, spark: SparkSession, job: str) -> None:
        self._spark, self._root = spark, run_dir(spark, job)
        self._kept: list[tuple[DataFrame, str]] = []
        self._count = 0

    def path(self) -> str:
        """A new folder of this run."""
        self._count += 1
        return f"{self._root}/{self._count:03d}"

    def keep(self, df: DataFrame) -> DataFrame:
        """Write ``df`` and return it read back; the shuffle files of the write are deleted when it is done."""
        path = self.path()
        before = self._spark.conf.get(_FREE_SHUFFLES, "false")
        self._spark.conf.set(_FREE_SHUFFLES, "true")
        try:
            df.write.parquet(path)
        finally:
            self._spark.conf.set(_FREE_SHUFFLES, before)
        stored = self._spark.read.schema(df.schema).parquet(path)
        self._kept.append((stored, path))
        return stored

    def drop(self, *tables: DataFrame) -> None:
        """Delete tables that ``keep`` returned, once nothing reads them any more."""
        for table in tables:
            for entry in [entry for entry in self._kept if entry[0] is table]:
                remove_staging(self._spark, entry[1])
                self._kept.remove(entry)

    def clear(self) -> None:
        """Delete all tables that ``keep`` returned and ``drop`` has not deleted."""
        self.drop(*[table for table, _ in self._kept])
