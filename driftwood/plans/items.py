"""Items that the same users view: the basis of "also viewed" recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from driftwood.runtime import cut_lineage

ITEM_PREFIX = "/item/"
#: Items of one user that one task pairs with all others of that user.
ITEMS_PER_SLICE = 200


def item_views(sessions: DataFrame) -> DataFrame:
    """Each user and item page once, however often the user viewed it."""
    pages = sessions.select("user_id", F.explode("pages_visited").alias("item"))
    return pages.filter(F.col("item").startswith(ITEM_PREFIX)).distinct()


def common_viewers(views: DataFrame) -> DataFrame:
    """For every two items that share a viewer, in byte order, how many users viewed both.

    ``views`` is read several times, so it should be stored. A user's items are cut
    into slices, and each slice meets all items of that user in a task of its own;
    a user who viewed the whole catalogue is thereby spread over the cluster.
    Counts are added up per task before they are shuffled, so what moves is bounded
    by pairs of items, not by pairs of views.
    """
    slices = views.groupBy("user_id").agg(F.ceil(F.count("*") / ITEMS_PER_SLICE).cast("int").alias("slices"))
    sliced = views.join(slices.filter("slices > 1"), "user_id", "left").fillna(1, ["slices"])
    left = sliced.select("user_id", F.pmod(F.xxhash64("item"), "slices").cast("int").alias("slice"), "item")
    right = sliced.select("user_id", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice"), F.col("item").alias("other_item"))
    pairs = left.join(right, ["user_id", "slice"]).filter("item < other_item")
    return pairs.groupBy("item", "other_item").agg(F.count("*").alias("common_viewers"))


def viewed_together(sessions: DataFrame, staging: str, top: int = 10) -> DataFrame:
    """For each item the ``top`` others that most of its viewers also viewed.

    Ties go to the smaller item in byte order. The distinct views and the pair
    counts are stored under ``staging``.
    """
    views = cut_lineage(item_views(sessions), f"{staging}/views")
    pairs = cut_lineage(common_viewers(views), f"{staging}/pairs")
    both_ways = pairs.union(pairs.select("other_item", "item", "common_viewers"))
    best = Window.partitionBy("item").orderBy(F.desc("common_viewers"), "other_item")
    ranked = both_ways.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top)
    viewers = views.groupBy("item").agg(F.count("*").alias("viewers"))
    return ranked.join(viewers, "item").select("item", "rank", "other_item", "common_viewers", "viewers")
