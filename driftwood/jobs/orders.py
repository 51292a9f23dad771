"""Shop order jobs: snapshot export, status mart, upserts and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood import runtime
from driftwood.operators import audit
from driftwood.plans import orders
from driftwood.sinks.csv import OBJECT_LINE_END, read_csv_text, write_csv
from driftwood.sinks.tables import conform, publish_version, replace_table


def _orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runtime.read_table(runtime.configure(spark), tables_dir, "shop_orders")


def _updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runtime.read_table(runtime.configure(spark), tables_dir, "order_updates")


def export_snapshot(order_rows: DataFrame, path: str) -> DataFrame:
    """Write ``order_rows`` as one CSV object in order_id order; return it read back as text.

    The object at ``path`` is replaced as a whole.
    """
    text = orders.snapshot_text(order_rows).withColumn("_order", F.col("order_id").cast("bigint"))
    write_csv(text, path, order_by=["_order"], single_object=True, columns=orders.ORDER_COLUMNS)
    return read_csv_text(order_rows.sparkSession, path, orders.ORDER_COLUMNS, OBJECT_LINE_END)


def publish_snapshot(order_rows: DataFrame) -> DataFrame:
    """Replace the published snapshot of the orders table in one step; return it read back as text."""
    spark = order_rows.sparkSession
    return publish_version(spark, runtime.published_path(spark, "orders.csv"), lambda path: export_snapshot(order_rows, path))


def publish_status_mart(snapshot: DataFrame) -> DataFrame:
    """Build the status mart from snapshot text and replace the published one, a CSV object, in one step."""
    mart, spark = orders.status_mart(snapshot), snapshot.sparkSession
    publish_version(spark, runtime.published_path(spark, "orders_by_status.csv"), lambda path: write_csv(mart, path, order_by=["status"], single_object=True))
    return orders.order_status_sorted(mart)


def orders_daily_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, total, mean and extremes of order amounts per creation day."""
    return orders.daily_stats(_orders(spark, tables_dir))


def audit_shop_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violations of the orders table's constraints; the snapshot is exported only when all pass."""
    src = _orders(spark, tables_dir)
    run = runtime.run_dir(spark, "audit_shop_orders")
    report = runtime.cut_lineage(audit.run_rules(src, audit.shop_order_rules()), f"{run}/report")
    audit.publish_if_passed(report, lambda: publish_snapshot(src))
    return report


def export_orders_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the orders table to one CSV object, replacing the previous snapshot."""
    src = _orders(spark, tables_dir)
    audit.require_passed(audit.run_rules(src, audit.shop_order_rules()), "shop_orders")
    return publish_snapshot(src)


def verify_orders_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write a snapshot to a fresh location, read it back as text and count mismatches."""
    src = _orders(spark, tables_dir)
    back = export_snapshot(src, f"{runtime.run_dir(spark, 'verify_orders_snapshot')}/orders.csv")
    expected = orders.snapshot_text(src)
    mismatched = expected.join(back, orders.ORDER_COLUMNS, "left_anti")
    counts = (
        src.agg(F.count(F.lit(1)).alias("source_rows")).first()["source_rows"],
        back.count(),
        mismatched.count(),
    )
    return spark.createDataFrame([counts], "source_rows bigint, snapshot_rows bigint, mismatched_rows bigint")


def orders_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status mart from the CSV snapshot, published as CSV."""
    return publish_status_mart(publish_snapshot(_orders(spark, tables_dir)))


def apply_order_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the upsert batches in batch order and write the resulting orders table."""
    updated = orders.apply_updates(_orders(spark, tables_dir), _updates(spark, tables_dir))
    path = f"{runtime.run_dir(spark, 'apply_order_updates')}/shop_orders"
    return replace_table(updated, path, orders.ORDER_SCHEMA)


def orders_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every order and the batches that it spans."""
    return orders.order_history(_orders(spark, tables_dir), _updates(spark, tables_dir))


def apply_order_amount_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the batches changing only amounts of existing orders; write the table."""
    updated = orders.apply_amount_updates(_orders(spark, tables_dir), _updates(spark, tables_dir))
    path = f"{runtime.run_dir(spark, 'apply_order_amount_updates')}/shop_orders"
    return replace_table(updated, path, orders.ORDER_SCHEMA)


def orders_by_status_after_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the batches, export a new snapshot, rebuild the status mart from it."""
    run = runtime.run_dir(spark, "orders_by_status_after_updates")
    updated = orders.apply_updates(_orders(spark, tables_dir), _updates(spark, tables_dir))
    table = replace_table(updated, f"{run}/shop_orders", orders.ORDER_SCHEMA)
    return publish_status_mart(publish_snapshot(conform(table, orders.ORDER_SCHEMA)))


def export_snapshot_from_database(spark: SparkSession, url: str, table: str, path: str,
                                  num_partitions: int = 8, properties: dict[str, str] | None = None) -> DataFrame:
    """Snapshot a database orders table to one CSV object at ``path``.

    The table is read over JDBC in ``num_partitions`` parallel range scans
    on ``order_id`` (bounds come from one MIN/MAX query), only the snapshot
    columns are selected, and the object is written in order_id order.
    """
    from driftwood.sources.jdbc import read_jdbc_table, read_key_bounds

    runtime.configure(spark)
    lo, hi = read_key_bounds(spark, url, table, "order_id", properties)
    src = read_jdbc_table(spark, url, table, orders.ORDER_COLUMNS, "order_id", lo, hi, num_partitions,
                          {**(properties or {}), "preferTimestampNTZ": "true"})
    return export_snapshot(src, path)
