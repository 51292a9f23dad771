"""Round trip through an in-process Derby database: table replace, partitioned read, CSV snapshot."""

import uuid

from driftwood.jobs.orders import export_snapshot_from_database
from driftwood.plans import orders
from driftwood.sinks.tables import conform
from driftwood.sources.jdbc import read_jdbc_table, write_jdbc_table
from tests.oracle import rows_of


def test_orders_round_trip_through_database(spark, sf001, tmp_path):
    url = f"jdbc:derby:memory:shop{uuid.uuid4().hex[:8]};create=true"
    src = spark.read.parquet(f"{sf001}/shop_orders.parquet")
    props = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver",
             "createTableColumnTypes": "customer_name VARCHAR(400), status VARCHAR(40)"}
    write_jdbc_table(src, url, "SHOP_ORDERS", props, truncate=False)
    back = read_jdbc_table(spark, url, "SHOP_ORDERS", orders.ORDER_COLUMNS, "order_id", 1, 2000, 4,
                           {"driver": props["driver"], "preferTimestampNTZ": "true"})
    assert back.rdd.getNumPartitions() == 4
    assert rows_of(conform(back, orders.ORDER_SCHEMA)) == rows_of(src.select(*orders.ORDER_COLUMNS))
    snap = export_snapshot_from_database(spark, url, "SHOP_ORDERS", str(tmp_path / "orders.csv"), 4,
                                         {"driver": props["driver"]})
    assert rows_of(snap) == rows_of(orders.snapshot_text(src))
