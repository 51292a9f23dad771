"""Table writes: replace, partitioned overwrite, quarantine."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from typing import TypeVar

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

T = TypeVar("T")
_SWITCH_SCHEMA = "number bigint, version string"


def conform(df: DataFrame, schema: str | StructType) -> DataFrame:
    """Columns of ``schema``, in its order, cast to its types."""
    st = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in st.fields])


def _last_switch(spark: SparkSession, path: str) -> tuple[int, str | None]:
    """Number and folder name of the version published last; (0, None) before the first one."""
    try:
        switches = spark.read.schema(_SWITCH_SCHEMA).parquet(f"{path}/switches")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0, None
    last = switches.orderBy(F.desc("number")).first()
    return tuple(last) if last else (0, None)


def current_version(spark: SparkSession, path: str) -> str | None:
    """The folder that holds the published version of ``path``; None before the first one."""
    _, version = _last_switch(spark, path)
    return version and f"{path}/versions/{version}"


def publish_version(spark: SparkSession, path: str, write: Callable[[str], T]) -> T:
    """Replace what is published under ``path`` by what ``write`` puts into a new folder.

    The folder is complete before a single small file switches to it, so readers
    see the old version or the new one, and a failing ``write`` leaves the old
    one in place. Earlier versions stay for readers that opened them; whoever
    owns the folder decides when they go. One writer at a time.
    """
    version = uuid.uuid4().hex
    result = write(f"{path}/versions/{version}")
    number, _ = _last_switch(spark, path)
    spark.createDataFrame([(number + 1, version)], _SWITCH_SCHEMA).coalesce(1).write.mode("append").parquet(f"{path}/switches")
    return result


def replace_table(df: DataFrame, path: str, schema: str | StructType | None = None) -> DataFrame:
    """Replace all rows of the table published under ``path`` in one step and read it back.

    With ``schema`` the rows are first cast to the table's declared schema,
    so a refresh never changes column types. The old version stays readable
    if writing fails; see :func:`publish_version`.
    """
    out = conform(df, schema) if schema is not None else df

    def write(folder: str) -> DataFrame:
        out.write.parquet(folder)
        return df.sparkSession.read.parquet(folder)

    return publish_version(df.sparkSession, path, write)


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """The table published under ``path``, in its current version."""
    folder = current_version(spark, path)
    if folder is None:
        raise FileNotFoundError(f"nothing is published under {path}")
    return spark.read.parquet(folder)


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    only_touched: bool = True,
) -> None:
    """Write ``df`` partitioned by ``partition_by``.

    With ``only_touched`` the overwrite is dynamic: partitions that ``df``
    holds rows for are replaced, all others keep their files. A rebalance
    shuffle on the partition columns groups each value's rows into few
    files; adaptive execution splits a value holding a third of all rows
    over many tasks and merges small ones.
    """
    mode = "dynamic" if only_touched else "static"
    (
        df.hint("rebalance", *partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", mode)
        .partitionBy(*partition_by)
        .parquet(path)
    )


def read_partitioned(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.option("basePath", path).parquet(path)


def append_rows(df: DataFrame, path: str) -> None:
    """Append ``df`` to the Parquet table at ``path`` (a quarantine, a log)."""
    df.write.mode("append").parquet(path)


def partition_values(df: DataFrame, column: str) -> list:
    """The distinct values of a partition column in ``df`` (dates or buckets).

    The set is bounded by the table's partition count, not by its rows, so
    it is small enough to hand to the scan as a static partition filter.
    """
    return [r[0] for r in df.select(column).distinct().collect()]


def read_partitions(spark: SparkSession, path: str, column: str, values: list) -> DataFrame:
    """Only the partitions of the table at ``path`` whose ``column`` is in ``values``."""
    return read_partitioned(spark, path).filter(F.col(column).isin(values))
