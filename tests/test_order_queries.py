"""Order jobs against expected-result SQL over the sf0.01 tables."""

import os

import pytest

from driftwood.jobs import orders as jobs
from driftwood.jobs import orders_sql as sql
from tests.oracle import assert_same, duck

CASES = {
    "orders_daily_stats": sql.ORDERS_DAILY_STATS_SQL,
    "audit_shop_orders": sql.AUDIT_SHOP_ORDERS_SQL,
    "export_orders_snapshot": sql.EXPORT_ORDERS_SNAPSHOT_SQL,
    "verify_orders_snapshot": sql.VERIFY_ORDERS_SNAPSHOT_SQL,
    "orders_by_status": sql.ORDERS_BY_STATUS_SQL,
    "orders_history": sql.ORDERS_HISTORY_SQL,
    "apply_order_updates": sql.APPLY_ORDER_UPDATES_SQL,
    "apply_order_amount_updates": sql.APPLY_ORDER_AMOUNT_UPDATES_SQL,
    "orders_by_status_after_updates": sql.ORDERS_BY_STATUS_AFTER_UPDATES_SQL,
}


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_expected_sql(spark, sf001, con, name):
    assert_same(getattr(jobs, name)(spark, sf001), con, CASES[name])


def test_status_mart_sorted_in_binary_order(spark, sf001):
    statuses = [r["status"] for r in jobs.orders_by_status(spark, sf001).collect()]
    assert statuses == sorted(statuses, key=lambda s: s.encode("utf-8"))


def test_snapshot_bytes_follow_python_csv(spark, tmp_path):
    import csv
    import io

    from driftwood.jobs.orders import export_snapshot
    # Made-up orders with the awkward text a snapshot must survive.
    rows = [(2, ' "Bob", Jr ', "", "20.00"), (1, "line\nbreak", " new", "0.00"), (10, "  pad  ", "paid ", "1.50")]
    df = spark.createDataFrame(rows, "order_id bigint, customer_name string, status string, amount string")
    df = df.selectExpr("order_id", "customer_name", "status", "cast(amount as decimal(12,2)) as amount",
                       "timestamp_ntz'2025-01-02 03:04:05' as created_at")
    path = str(tmp_path / "snap.csv")
    back = export_snapshot(df, path)
    part = [f for f in os.listdir(path) if f.startswith("part-")]
    assert len(part) == 1
    data = open(os.path.join(path, part[0]), "rb").read().decode("utf-8")
    buf = io.StringIO()
    w = csv.writer(buf, lineterminator="\r\n")
    w.writerow(["order_id", "customer_name", "status", "amount", "created_at"])
    for oid, name, status, amount in sorted(rows):
        w.writerow([oid, name, status, f"{float(amount):.2f}", "2025-01-02 03:04:05"])
    assert data == buf.getvalue()
    assert sorted(tuple(r) for r in back.collect()) == sorted(
        (str(o), n, s, f"{float(a):.2f}", "2025-01-02 03:04:05") for o, n, s, a in rows)


def test_empty_snapshot_is_empty_text(spark, tmp_path):
    from driftwood.jobs.orders import export_snapshot
    df = spark.createDataFrame([], "order_id bigint, customer_name string, status string, "
                                   "amount decimal(12,2), created_at timestamp_ntz")
    path = str(tmp_path / "empty.csv")
    export_snapshot(df, path)
    text = "".join(open(os.path.join(path, f)).read() for f in os.listdir(path) if f.startswith("part-"))
    assert text == ""


def test_blank_amount_fails_status_mart(spark):
    from driftwood.plans.orders import status_mart
    snap = spark.createDataFrame([("1", "a", "paid", "10.00", "x"), ("2", "b", "paid", "", "x")],
                                 "order_id string, customer_name string, status string, amount string, "
                                 "created_at string")
    with pytest.raises(Exception, match="not a number"):
        status_mart(snap).collect()


def test_snapshot_object_is_in_order_id_order(spark, sf001, tmp_path):
    from driftwood.jobs.orders import export_snapshot
    import csv
    src = spark.read.parquet(f"{sf001}/shop_orders.parquet").repartition(7)
    path = str(tmp_path / "orders.csv")
    export_snapshot(src, path)
    part = [f for f in os.listdir(path) if f.startswith("part-")]
    assert len(part) == 1
    with open(os.path.join(path, part[0]), newline="", encoding="utf-8") as f:
        ids = [int(r[0]) for r in list(csv.reader(f))[1:]]
    assert ids == sorted(ids) and len(ids) == src.count()
