"""Relational database tables over JDBC."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    columns: Sequence[str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int = 1,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """A full snapshot of ``table`` (or of ``columns`` of it).

    With ``partition_column`` and bounds the scan is split into
    ``num_partitions`` range queries that run in parallel; column pruning
    and filters are pushed into the database's SELECT.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    df = reader.load()
    return df.select(*columns) if columns else df


def write_jdbc_table(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                     truncate: bool = True, batch_size: int = 500) -> None:
    """Replace the rows of ``table``; with ``truncate`` its declared schema is kept."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table)
    writer = writer.option("truncate", str(truncate).lower()).option("batchsize", str(batch_size))
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.mode("overwrite").save()


def read_key_bounds(spark: SparkSession, url: str, table: str, key: str,
                    properties: dict[str, str] | None = None) -> tuple[int, int]:
    """MIN and MAX of ``key`` for range-partitioned reads.

    The aggregate is pushed down to the database, which quotes the column
    in its own dialect, so only one row comes back.
    """
    from pyspark.sql import functions as F

    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).option("pushDownAggregate", "true")
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    row = reader.load().agg(F.min(key), F.max(key)).first()
    lo, hi = row[0], row[1]
    return (int(lo) if lo is not None else 0, int(hi) if hi is not None else 0)
