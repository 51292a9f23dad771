"""Daily reporting marts over stored sessions.

Both marts are single aggregation plans: partial aggregation runs before
the shuffle, so a very active user or a page present in every session
does not concentrate raw rows in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftwood.functions.jsonfields import json_field, json_object

ACTIVITY_COLUMNS = [
    "activity_date",
    "user_id",
    "sessions_count",
    "total_duration_minutes",
    "avg_duration_minutes",
    "pages_visited_count",
    "actions_count",
    "devices",
]
POPULARITY_COLUMNS = ["activity_date", "item_type", "item_value", "hits", "unique_users"]
ACTIVITY_KEYS = ["activity_date", "user_id"]
POPULARITY_KEYS = ["activity_date", "item_type", "item_value"]

# Device buckets of the activity mart.
DEVICE_TYPES = ["mobile", "desktop", "tablet"]

ACTIVITY_SCHEMA = (
    "activity_date date, user_id string, sessions_count bigint, "
    "total_duration_minutes decimal(12,2), avg_duration_minutes decimal(12,2), "
    "pages_visited_count bigint, actions_count bigint, "
    "devices struct<mobile:bigint,desktop:bigint,tablet:bigint>"
)
POPULARITY_SCHEMA = (
    "activity_date date, item_type string, item_value string, hits bigint, unique_users bigint"
)


def activity_date(start: Column) -> Column:
    """The UTC calendar date a session belongs to (the session zone is UTC)."""
    return F.to_date(start)


def device_type(device: Column) -> Column:
    """The device JSON field ``type``, lower-cased but not stripped."""
    return F.lower(json_field(device, "type"))


def user_activity(sessions: DataFrame) -> DataFrame:
    """Per UTC start date and user: sessions, durations, array sizes, device mix.

    The mean is the exact sum divided by the count, rounded half away from
    zero to 2 places (not ``avg`` of a decimal, which rounds the quotient
    to 6 places first). Device types other than the three buckets, and
    unparseable device text, count in no bucket.
    """
    dtype = device_type(F.col("device"))
    agg = sessions.groupBy(activity_date(F.col("start_time")).alias("activity_date"), "user_id").agg(
        F.count(F.lit(1)).alias("sessions_count"),
        F.sum("session_duration_minutes").alias("_total"),
        F.sum(F.array_size("pages_visited")).alias("pages_visited_count"),
        F.sum(F.array_size("actions")).alias("actions_count"),
        *[F.count_if(dtype == F.lit(t)).alias(t) for t in DEVICE_TYPES],
    )
    return agg.select(
        "activity_date",
        "user_id",
        "sessions_count",
        F.col("_total").cast("decimal(12,2)").alias("total_duration_minutes"),
        F.round(F.col("_total") / F.col("sessions_count"), 2).cast("decimal(12,2)").alias("avg_duration_minutes"),
        F.coalesce(F.col("pages_visited_count"), F.lit(0)).cast("bigint").alias("pages_visited_count"),
        F.coalesce(F.col("actions_count"), F.lit(0)).cast("bigint").alias("actions_count"),
        F.struct(*[F.col(t) for t in DEVICE_TYPES]).alias("devices"),
    )


def _tagged(arr: Column, tag: str) -> Column:
    empty = F.array().cast("array<string>")
    return F.transform(
        F.coalesce(arr, empty),
        lambda v: F.struct(F.lit(tag).alias("item_type"), v.alias("item_value")),
    )


def session_items(sessions: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """One row per page and action element: date, user, item type and value.

    Pages and actions are unnested together in one generator over one
    scan, instead of two scans joined by a union.
    """
    items = F.concat(_tagged(F.col("pages_visited"), "page"), _tagged(F.col("actions"), "action"))
    return sessions.select(
        activity_date(F.col("start_time")).alias("activity_date"),
        "user_id",
        *extra,
        F.inline(items),
    )


def page_action_popularity(sessions: DataFrame) -> DataFrame:
    """Per date and page or action: element count (hits) and distinct users.

    The distinct count is planned as an aggregation on (item, user) first,
    then on item, so each shuffle carries at most one row per pair. Sessions
    are first dealt out by user in parts of limited size: a task holds all its
    pairs in memory, and a file read by one task can hold millions of sessions.
    """
    return (
        session_items(sessions.select("start_time", "user_id", "pages_visited", "actions").hint("rebalance", "user_id"))
        .groupBy(*POPULARITY_KEYS)
        .agg(F.count(F.lit(1)).alias("hits"), F.count_distinct("user_id").alias("unique_users"))
    )


# Sketch size for approximate distinct counts: 2^14 buckets, about 0.8%
# relative standard error; small groups are counted exactly by the sketch's
# list mode.
SKETCH_LG_K = 14


def _approx_distinct(c: str) -> Column:
    return F.greatest(F.hll_sketch_estimate(F.hll_sketch_agg(c, SKETCH_LG_K)), F.lit(1))


def approx_page_action_popularity(sessions: DataFrame) -> DataFrame:
    """Exact hits with sketch-based unique user counts, in one aggregation."""
    return (
        session_items(sessions)
        .groupBy(*POPULARITY_KEYS)
        .agg(F.count(F.lit(1)).alias("hits"), _approx_distinct("user_id").alias("unique_users"))
    )


def approx_daily_active_users(sessions: DataFrame) -> DataFrame:
    """Per UTC start date: exact session count and sketch-estimated distinct users."""
    return sessions.groupBy(activity_date(F.col("start_time")).alias("activity_date")).agg(
        F.count(F.lit(1)).alias("sessions"),
        _approx_distinct("user_id").alias("active_users"),
    )


def purchase_funnel(sessions: DataFrame) -> DataFrame:
    """Sessions per day that reach each step: browse, view an item, open the basket, pay.

    A session reaches a step if its pages hold all steps up to it in order,
    with any other pages between them. Sessions without pages count as well.
    """
    def advance(step: Column, page: Column) -> Column:
        wanted = (
            F.when(step == 0, page == "/browse").when(step == 1, page.startswith("/item/"))
            .when(step == 2, page == "/basket").when(step == 3, page == "/pay")
        )
        return F.when(wanted, step + 1).otherwise(step)

    reached = F.coalesce(F.aggregate("pages_visited", F.lit(0), advance), F.lit(0))
    steps = sessions.select(activity_date(F.col("start_time")).alias("activity_date"), reached.alias("reached"))
    names = ("browsed", "viewed_item", "used_basket", "paid")
    return steps.groupBy("activity_date").agg(
        F.count("*").alias("sessions"),
        *[F.count_if(F.col("reached") >= i).alias(name) for i, name in enumerate(names, 1)],
    )


def weekly_retention(sessions: DataFrame) -> DataFrame:
    """Users of each weekly cohort that are active so many weeks later.

    Weeks start on Monday (UTC); a user's cohort is the week of their first
    session. Each user is condensed to the set of their active weeks before the
    shuffle, so a very active user costs no more than the weeks of the table.
    """
    week = F.trunc(activity_date(F.col("start_time")), "week")
    users = sessions.groupBy("user_id").agg(F.min(week).alias("cohort_week"), F.collect_set(week).alias("weeks"))
    active = users.select("cohort_week", F.explode("weeks").alias("week"))
    later = (F.date_diff("week", "cohort_week") / 7).cast("int")
    counts = active.groupBy("cohort_week", later.alias("weeks_later")).agg(F.count("*").alias("active_users"))
    first_week = F.max(F.when(F.col("weeks_later") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_week"))
    return counts.withColumn("cohort_users", first_week)


def daily_reconciliation(activity: DataFrame, popularity: DataFrame) -> DataFrame:
    """Per date, page and action totals of both marts and whether they agree."""
    a = activity.groupBy("activity_date").agg(
        F.sum("pages_visited_count").alias("activity_pages"),
        F.sum("actions_count").alias("activity_actions"),
    )
    p = popularity.groupBy("activity_date").agg(
        F.sum(F.when(F.col("item_type") == "page", F.col("hits")).otherwise(0)).alias("popularity_pages"),
        F.sum(F.when(F.col("item_type") == "action", F.col("hits")).otherwise(0)).alias("popularity_actions"),
    )
    j = a.join(p, "activity_date", "full_outer")
    cols = {c: F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in
            ["activity_pages", "popularity_pages", "activity_actions", "popularity_actions"]}
    return j.select(
        "activity_date",
        *[v.alias(k) for k, v in cols.items()],
        ((cols["activity_pages"] == cols["popularity_pages"])
         & (cols["activity_actions"] == cols["popularity_actions"])).alias("balanced"),
    )


def device_labels(stored: DataFrame, fallback: str = "unknown") -> DataFrame:
    """Each session's device type stripped and lower-cased; ``fallback`` when missing.

    Only a text ``type`` of a JSON object counts; a non-object, an absent,
    NULL or non-text field, or a blank value gives the fallback.
    """
    from driftwood.functions.text import strip_space

    v = json_object(F.col("device"))
    field = F.try_variant_get(v, "$.type", "variant")
    is_text = F.schema_of_variant(field) == F.lit("STRING")
    text = F.when(is_text, F.try_variant_get(v, "$.type", "string"))
    label = F.nullif(F.lower(strip_space(text)), F.lit(""))
    return stored.select("session_id", "start_time", F.coalesce(label, F.lit(fallback)).alias("device_label"))
