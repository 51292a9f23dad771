"""Streaming order upserts: each batch applied whole and once, highest batch wins.

The orders table is split into hash buckets of ``order_id``; a micro-batch
rewrites only the buckets its orders fall into. Every row remembers the
``batch_no`` it came from, and a merge keeps per order the row of the
highest batch (original rows have none and always lose), so replaying a
batch after a restart or receiving batches grouped differently gives the
same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from driftwood.operators.merge import VersionedTable
from driftwood.plans import orders


class StreamingOrderStore:
    """The orders table kept current from a stream of upsert batches."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = 64):
        self.spark = spark
        self.root = root.rstrip("/")
        self.buckets = buckets
        self.table = VersionedTable(spark, f"{self.root}/shop_orders", ["order_id"], "bucket",
                                    [F.col("batch_no").desc_nulls_last()])

    def _bucket(self) -> F.Column:
        return F.pmod(F.xxhash64("order_id"), F.lit(self.buckets)).cast("int")

    def seed(self, shop_orders: DataFrame) -> None:
        rows = shop_orders.select(*orders.ORDER_COLUMNS).select(
            "*", F.lit(None).cast("int").alias("batch_no"), self._bucket().alias("bucket"))
        self.table.create(rows)

    def orders(self) -> DataFrame:
        return self.table.read().select(*orders.ORDER_COLUMNS)

    def apply(self, updates: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of update rows (one or more whole batches)."""
        orders.require_unique_batches(updates)
        rows = updates.select(*orders.ORDER_COLUMNS, "batch_no").withColumn("bucket", self._bucket())
        self.table.merge(rows, f"{self.root}/staging/{batch_id}")

    def start(self, updates_stream: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        writer = updates_stream.writeStream.foreachBatch(self.apply).option("checkpointLocation", checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
        return writer.start()
