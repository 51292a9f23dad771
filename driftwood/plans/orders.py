"""Shop orders: snapshots, upserts and the status mart.

Amounts are decimals end to end: sums are exact and rounded once, so the
result does not depend on how rows are partitioned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from driftwood.operators.dedup import latest_per_key
from driftwood.operators.upsert import DuplicateKeyError, duplicate_keys, upsert, upsert_columns

ORDER_COLUMNS = ["order_id", "customer_name", "status", "amount", "created_at"]
ORDER_SCHEMA = (
    "order_id bigint, customer_name string, status string, amount decimal(12,2), created_at timestamp_ntz"
)
STATUS_MART_SCHEMA = "status string, orders_count bigint, total_amount decimal(22,2)"

# A plain decimal amount as text: optional sign, digits, optional fraction.
AMOUNT_TEXT = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"


def daily_stats(orders: DataFrame) -> DataFrame:
    """Per calendar date of ``created_at``: count, exact total, rounded mean, extremes."""
    agg = orders.groupBy(F.to_date("created_at").alias("order_date")).agg(
        F.count(F.lit(1)).alias("orders_count"),
        F.sum("amount").alias("_total"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
    )
    return agg.select(
        "order_date",
        "orders_count",
        F.col("_total").cast("decimal(22,2)").alias("total_amount"),
        F.round(F.col("_total") / F.col("orders_count"), 2).cast("decimal(22,2)").alias("avg_amount"),
        F.col("min_amount").cast("decimal(12,2)").alias("min_amount"),
        F.col("max_amount").cast("decimal(12,2)").alias("max_amount"),
    )


def snapshot_text(orders: DataFrame) -> DataFrame:
    """Orders as the text the snapshot holds: amounts with two decimals, times to the second."""
    return orders.select(
        F.col("order_id").cast("string").alias("order_id"),
        F.col("customer_name"),
        F.col("status"),
        F.col("amount").cast("decimal(38,2)").cast("string").alias("amount"),
        F.date_format(F.col("created_at"), "yyyy-MM-dd HH:mm:ss").alias("created_at"),
    )


def status_mart(snapshot: DataFrame) -> DataFrame:
    """Per status text (not normalised): order count and the exact amount total.

    A blank or non-numeric amount fails the job when the aggregation runs,
    instead of being skipped by ``sum``.
    """
    amount = F.col("amount")
    parsed = F.when(amount.rlike(AMOUNT_TEXT), amount.cast("decimal(28,6)")).otherwise(
        F.raise_error(F.concat(F.lit("order amount is not a number: '"), F.coalesce(amount, F.lit("NULL")),
                               F.lit("'"))).cast("decimal(28,6)")
    )
    return (
        snapshot.groupBy("status")
        .agg(F.count(F.lit(1)).alias("orders_count"), F.sum(parsed).alias("_total"))
        .select("status", "orders_count", F.round("_total", 2).cast("decimal(22,2)").alias("total_amount"))
    )


def order_status_sorted(mart: DataFrame) -> DataFrame:
    """Rows ordered by status in binary order."""
    return mart.orderBy(F.col("status").cast("binary"))


def require_unique_batches(updates: DataFrame) -> None:
    """Reject the run when a batch holds the same order_id twice."""
    dups = duplicate_keys(updates, ["batch_no", "order_id"]).select("batch_no").distinct().limit(20).collect()
    if dups:
        raise DuplicateKeyError(f"order batches repeat an order_id: {sorted(r['batch_no'] for r in dups)}")


def apply_updates(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply upsert batches in ascending ``batch_no``, replacing whole rows.

    Applying batches one after another leaves each order with the row of
    the highest batch holding it; that row is picked in one pass (a top-1
    per order_id) and upserted once, instead of one join per batch.
    """
    require_unique_batches(updates)
    latest = latest_per_key(updates, ["order_id"], [F.col("batch_no").desc()])
    return upsert(orders.select(*ORDER_COLUMNS), latest.select(*ORDER_COLUMNS), ["order_id"])


def order_history(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Every version of every order, with the batches between which it held.

    An order's rows are compared with the one just before them in batch order; runs
    of equal values are one version. The row of the orders table comes first and
    has no batch. The versions without ``to_batch`` are what ``apply_updates`` gives.
    """
    require_unique_batches(updates)
    initial = orders.select(F.lit(None).cast("int").alias("from_batch"), *ORDER_COLUMNS)
    rows = initial.unionByName(updates.select(F.col("batch_no").alias("from_batch"), *ORDER_COLUMNS))
    in_order = Window.partitionBy("order_id").orderBy(F.col("from_batch").asc_nulls_first())
    values = F.struct(*ORDER_COLUMNS[1:])
    changed = rows.withColumn("_same", values.eqNullSafe(F.lag(values).over(in_order))).filter("NOT _same")
    return changed.select(
        "order_id",
        F.row_number().over(in_order).alias("version"),
        "from_batch",
        F.lead("from_batch").over(in_order).alias("to_batch"),
        *ORDER_COLUMNS[1:],
    )


def apply_amount_updates(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply batches so that existing orders only get a new amount.

    New orders are inserted whole by the first batch holding them; later
    batches change only their amount. In closed form: the amount of the
    highest batch, the other columns of the lowest batch, then an upsert
    that updates only ``amount`` of existing orders.
    """
    require_unique_batches(updates)
    folded = updates.groupBy("order_id").agg(
        F.max_by("amount", "batch_no").alias("amount"),
        F.min_by(F.struct("customer_name", "status", "created_at"), "batch_no").alias("_first"),
    )
    batch = folded.select(
        "order_id", "_first.customer_name", "_first.status", "amount", "_first.created_at"
    )
    return upsert_columns(orders.select(*ORDER_COLUMNS), batch, ["order_id"], ["amount"])
