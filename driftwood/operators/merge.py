"""Version-aware merges into partitioned Parquet tables.

A table is split into partitions (dates, or hash buckets of the key). A
merge touches only the partitions its batch falls into: it reads their
current rows, keeps per key the best version among current and incoming
rows, writes the result to a fresh staging folder, and then replaces just
those partitions (dynamic partition overwrite). Because the best version
does not depend on arrival order, replaying a batch after a failure or
applying batches in any grouping gives the same table.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from driftwood.operators.dedup import latest_per_key
from driftwood.runtime import remove_staging
from driftwood.sinks.tables import partition_values, read_partitioned, read_partitions, write_partitioned


class VersionedTable:
    """A Parquet table partitioned by ``partition_col`` with one row per ``keys``.

    ``version`` orders candidate rows best first; rows without a version
    (for example the table's original rows) must sort last, so any applied
    version replaces them.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], partition_col: str,
                 version: Sequence[Column]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.partition_col = partition_col
        self.version = list(version)

    def create(self, rows: DataFrame) -> None:
        """Write ``rows`` (which hold ``partition_col``) as the whole table."""
        write_partitioned(rows, self.path, [self.partition_col], only_touched=False)

    def read(self) -> DataFrame:
        return read_partitioned(self.spark, self.path)

    def merge(self, batch: DataFrame, staging_root: str) -> DataFrame:
        """Merge ``batch`` (same columns as the table); return the touched partition values."""
        staging = f"{staging_root.rstrip('/')}/{uuid.uuid4().hex}"
        batch.write.parquet(f"{staging}/batch")
        staged = self.spark.read.parquet(f"{staging}/batch")
        values = partition_values(staged, self.partition_col)
        touched_type = staged.schema[self.partition_col].dataType.simpleString()
        if values:
            current = read_partitions(self.spark, self.path, self.partition_col, values)
            candidates = current.unionByName(staged.select(*current.columns))
            best = latest_per_key(candidates, self.keys, self.version)
            best.write.parquet(f"{staging}/merged")
            write_partitioned(self.spark.read.parquet(f"{staging}/merged"), self.path, [self.partition_col])
        remove_staging(self.spark, staging)
        return self.spark.createDataFrame([(v,) for v in values], f"{self.partition_col} {touched_type}")
