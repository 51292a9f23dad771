from pyspark.sql import functions as F

from driftwood.runtime import configure, small_parts


def test_small_parts_stay_small_where_rows_are_grouped_by_key(spark):
    configure(spark)
    rows = spark.range(3_000_000).withColumn("key", F.xxhash64("id")).hint("rebalance", "key")
    with small_parts(spark, "1m"):
        sizes = rows.groupBy("key").count().groupBy(F.spark_partition_id()).count().collect()
    assert len(sizes) > 8
    assert max(size["count"] for size in sizes) < 3_000_000 / 10
