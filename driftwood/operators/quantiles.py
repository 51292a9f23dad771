"""Global quantiles with linear interpolation, exact and approximate.

Exact quantiles first count rows per distinct value (a distributed,
partially aggregated group-by, so a value held by a third of all rows is
one count). The ranks are then found by a distributed prefix sum, at every
size: the value counts are range-partitioned, each partition's total is
summed, and only the partitions that hold a wanted rank are read again, with
a running sum inside each. One total per partition and a few values reach the
driver. The approximate form uses
Spark's quantile sketch with a bounded rank error.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from driftwood import runtime

def _interpolate(n: int, q: float, value_at) -> float | None:
    if n == 0:
        return None
    pos = q * (n - 1)
    lo, hi = math.floor(pos), math.ceil(pos)
    if value_at(lo) == value_at(hi):
        return value_at(lo)
    return (hi - pos) * value_at(lo) + (pos - lo) * value_at(hi)


def _values_at_ranks(freq: DataFrame, ranks: set[int]) -> dict[int, float]:
    """Value at each 0-based rank of the multiset given by (v, w) counts."""
    spark = freq.sparkSession
    staged = f"{runtime.run_dir(spark, 'quantiles')}/{uuid.uuid4().hex}"
    ranged = runtime.cut_lineage(freq.repartitionByRange("v").withColumn("part", F.spark_partition_id()), staged)
    totals = sorted((r["part"], r["total"]) for r in ranged.groupBy("part").agg(F.sum("w").alias("total")).collect())
    offsets, running = {}, 0
    for part, total in totals:
        if any(running <= r < running + total for r in ranks):
            offsets[part] = running
        running += total
    before = F.coalesce(*[F.when(F.col("part") == part, F.lit(offset)) for part, offset in offsets.items()])
    cum = F.sum("w").over(Window.partitionBy("part").orderBy("v").rowsBetween(Window.unboundedPreceding, 0))
    located = ranged.filter(F.col("part").isin(list(offsets))).select("v", "w", (cum + before).alias("end"))
    hit = F.lit(False)
    for r in ranks:
        hit = hit | ((F.col("end") - F.col("w") <= r) & (F.lit(r) < F.col("end")))
    rows = located.filter(hit).collect()
    runtime.remove_staging(spark, staged)
    out = {}
    for r in ranks:
        for row in rows:
            if row["end"] - row["w"] <= r < row["end"]:
                out[r] = row["v"]
    return out


def exact_quantiles(df: DataFrame, column: str, qs: Sequence[float]) -> DataFrame:
    """One row: ``n`` and the quantiles ``q_<i>`` at position q*(n-1) of the sorted values.

    Linear interpolation between the neighbouring values; NULLs are ignored;
    with no rows every quantile is NULL. The figures are computed when this
    is called and the staged value counts are removed afterwards.
    """
    spark = df.sparkSession
    qs = list(qs)
    vals = df.select(F.col(column).cast("double").alias("v")).filter(F.col("v").isNotNull())
    staged = f"{runtime.run_dir(spark, 'quantiles')}/{uuid.uuid4().hex}"
    freq = runtime.cut_lineage(vals.groupBy("v").agg(F.count(F.lit(1)).alias("w")), staged)
    n = int(freq.agg(F.coalesce(F.sum("w"), F.lit(0))).first()[0])
    schema = "n bigint, " + ", ".join(f"q_{i} double" for i in range(len(qs)))
    if n == 0:
        row = (0, *[None] * len(qs))
    else:
        ranks = {r for q in qs for r in {math.floor(q * (n - 1)), math.ceil(q * (n - 1))}}
        at = _values_at_ranks(freq, ranks)
        row = (n, *[_interpolate(n, q, at.__getitem__) for q in qs])
    runtime.remove_staging(spark, staged)
    return spark.createDataFrame([row], schema)


def approx_quantiles(df: DataFrame, column: str, qs: Sequence[float], accuracy: int = 10_000) -> DataFrame:
    """One row: ``n`` and values ``q_<i>`` whose rank is within n/accuracy of q*(n-1)."""
    qs = list(qs)
    agg = df.filter(F.col(column).isNotNull()).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(F.col(column), qs, accuracy).alias("_q"),
    )
    return agg.select("n", *[F.col("_q")[i].alias(f"q_{i}") for i in range(len(qs))])


def strictly_between(df: DataFrame, column: str, bounds: DataFrame, low: str, high: str) -> DataFrame:
    """Rows with ``low < column < high`` for the one-row ``bounds``.

    The two bounds are computed once (one small aggregation job) and enter
    the filter as literals, so ``df`` is filtered inside its scan stage with
    no join and no shuffle. NULL bounds (no rows) keep nothing.
    """
    lo, hi = bounds.select(low, high).first()
    return df.filter((F.col(column) > F.lit(lo)) & (F.col(column) < F.lit(hi)))
