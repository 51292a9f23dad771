"""Keep one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Per ``keys``, the whole row that sorts first by ``order``.

    ``order`` must make the choice unique (end with a unique tie-break), so
    reruns pick the same row. ``row_number() == 1`` is planned as a group
    limit on both sides of the shuffle, so each map task forwards at most
    one row per key and a hot key does not pile up in one reducer.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")
