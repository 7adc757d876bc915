import datetime as dt
import os
import shutil
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from pyspark.sql.types import LongType, StructField, StructType

from cartwheel import jobs
from cartwheel.functions.timefn import as_timestamp
from cartwheel.operators import marts
from cartwheel.operators import orders as order_ops
from cartwheel.plans.layout import Warehouse
from cartwheel.plans.refresh import warehouse_refresh
from cartwheel.plans.signups import infer_signups
from cartwheel.plans.snapshot import backfill_snapshot, upsert_snapshot
from cartwheel.plans.status_job import advance_status_log, append_refunds, order_status_catchup, settle_cancellations
from cartwheel.schemas import ORDER_STATUS_EVENTS, PRODUCTS, RAW_TABLES, REFUND_RETURN_EVENTS
from cartwheel.sources.ids import append_with_ids
from cartwheel.sources.raw import read_raw
from cartwheel.sources.store import append_table


def _catalog(spark):
    products = spark.createDataFrame(
        [("P1", "n1", "c", Decimal("10.00"), "b"), ("P2", "n2", "c", Decimal("20.00"), "b"), ("P3", "n3", "c", Decimal("30.00"), "b")],
        "product_id string, product_name string, product_category string, product_price decimal(10,2), product_brand string",
    )
    orders = spark.createDataFrame([("o1", dt.datetime(2025, 10, 5, 9)), ("o2", dt.datetime(2025, 10, 5, 18))], "order_id string, order_date timestamp_ntz")
    items = spark.createDataFrame(
        [("o1", "P1", Decimal("9.00")), ("o2", "P1", Decimal("9.00")), ("o1", "P2", Decimal("18.00")), ("o2", "P2", Decimal("19.00")), ("o9", "P3", Decimal("1.00"))],
        "order_id string, product_id string, unit_price decimal(10,2)",
    )
    return products, items, orders


def test_snapshot_days_and_keyed_upsert(spark, scratch):
    products, items, orders = _catalog(spark)
    day = {(r.product_id, r.product_price) for r in marts.dim_product(products, items, orders, "2025-10-05").collect()}
    assert day == {("P1", Decimal("9.00")), ("P2", Decimal("18.00")), ("P2", Decimal("19.00")), ("P3", Decimal("30.00"))}
    next_day = marts.dim_product(products, items, orders, "2025-10-06").collect()
    assert sorted(r.product_price for r in next_day) == [Decimal("10.00"), Decimal("20.00"), Decimal("30.00")]

    path = os.path.join(scratch, "dim_product")
    backfill_snapshot(spark, products, items, orders, path, dt.date(2025, 10, 4), dt.date(2025, 10, 6))
    first = sorted(spark.read.parquet(path).collect())
    assert len(first) == 10
    backfill_snapshot(spark, products, items, orders, path, dt.date(2025, 10, 4), dt.date(2025, 10, 6))
    assert sorted(spark.read.parquet(path).collect()) == first
    smaller = marts.dim_product(products.where("product_id <> 'P3'"), items, orders, "2025-10-05")
    after = sorted(upsert_snapshot(spark, smaller, path).collect())
    assert after == first
    upsert_snapshot(spark, smaller.limit(0), path)
    assert sorted(spark.read.parquet(path).collect()) == first


def test_backfill_equals_daily_snapshots(spark, scratch, sf001):
    products, items, orders = (read_raw(spark, sf001, t) for t in ("products", "order_items", "shop_orders"))
    start, end = dt.date(2025, 11, 13), dt.date(2025, 11, 16)
    path = os.path.join(scratch, "dim_product")
    stored = backfill_snapshot(spark, products, items, orders, path, start, end)
    daily = None
    for offset in range((end - start).days + 1):
        one = marts.dim_product(products, items, orders, start + dt.timedelta(days=offset))
        daily = one if daily is None else daily.unionByName(one)
    assert sorted(stored.collect()) == sorted(daily.collect())


def test_refresh_is_repeatable_and_fails_whole_on_a_missing_source(spark, scratch, sf0001):
    warehouse = Warehouse(os.path.join(scratch, "warehouse"))
    as_of = dt.datetime(2025, 12, 1)
    first = sorted(warehouse_refresh(spark, sf0001, warehouse, as_of).collect())
    assert len(first) == 11
    assert sorted(warehouse_refresh(spark, sf0001, warehouse, as_of).collect()) == first

    partial = os.path.join(scratch, "partial")
    os.makedirs(partial)
    for name in RAW_TABLES:
        if name != "products":
            shutil.copy(os.path.join(sf0001, f"{name}.parquet"), os.path.join(partial, f"{name}.parquet"))
    other = Warehouse(os.path.join(scratch, "other"))
    with pytest.raises(Exception):
        warehouse_refresh(spark, partial, other, as_of)
    assert not os.path.exists(other.mart("dim_user"))


def test_status_step_appends_once(spark, scratch):
    placed = spark.createDataFrame(
        [("a", dt.datetime(2025, 10, 9, 8)), ("e", dt.datetime(2025, 9, 20))], "order_id string, order_date timestamp_ntz"
    )
    log = os.path.join(scratch, "status")
    append_table(
        spark.createDataFrame([(40, "e", "delivered", dt.datetime(2025, 9, 26, 12), "T", "UPS", None)], ORDER_STATUS_EVENTS),
        log,
        ORDER_STATUS_EVENTS,
    )
    as_of = dt.datetime(2025, 10, 10, 12)
    emitted = advance_status_log(spark, placed, log, as_of).collect()
    assert sorted((r.order_id, r.status) for r in emitted) == [("a", "placed"), ("e", "final")]
    stored = spark.read.schema(ORDER_STATUS_EVENTS).parquet(log)
    assert sorted(r.status_event_id for r in stored.collect()) == [40, 41, 42]
    assert advance_status_log(spark, placed, log, as_of).count() == 0


def test_infer_signups_rerun_adds_nothing(spark, scratch, sf001):
    path = os.path.join(scratch, "signups")
    append_table(read_raw(spark, sf001, "signup_events"), path, RAW_TABLES["signup_events"])
    logins = read_raw(spark, sf001, "login_events")
    first = infer_signups(spark, logins, path, 30).collect()
    assert len(first) == jobs.users_without_signup(spark, sf001).count()
    assert infer_signups(spark, logins, path, 30).count() == 0
    table = spark.read.parquet(path)
    assert table.select("signup_id").distinct().count() == table.count()
    old_max = read_raw(spark, sf001, "signup_events").agg(F.max("signup_id")).first()[0]
    added = table.where(F.col("signup_id") > old_max)
    assert added.count() == len(first)
    assert added.where(F.col("email").isNotNull() | F.col("signup_method").isNotNull()).count() == 0


def test_catchup_equals_a_full_step_each_day(spark, scratch, sf001):
    orders = read_raw(spark, sf001, "shop_orders")
    status = read_raw(spark, sf001, "order_status_events")
    fast, slow = os.path.join(scratch, "fast"), os.path.join(scratch, "slow")
    append_table(status, fast, ORDER_STATUS_EVENTS)
    append_table(status, slow, ORDER_STATUS_EVENTS)
    end = dt.date(2025, 12, 31)
    got = sorted(order_status_catchup(spark, orders, fast, end).collect())

    start = read_raw(spark, sf001, "order_status_events").agg(F.max("timestamp")).first()[0].date() + dt.timedelta(days=1)
    expected = []
    day = start
    while day <= end:
        step = advance_status_log(spark, orders, slow, dt.datetime.combine(day, dt.time())).collect()
        expected += [(r.order_id, r.status, r.timestamp, day) for r in step]
        day += dt.timedelta(days=1)
    assert [tuple(r) for r in got] == sorted(expected)
    assert got, "the catch-up should emit events on this data"
    fast_log = sorted(spark.read.schema(ORDER_STATUS_EVENTS).parquet(fast).drop("status_event_id").collect())
    slow_log = sorted(spark.read.schema(ORDER_STATUS_EVENTS).parquet(slow).drop("status_event_id").collect())
    assert fast_log == slow_log
    assert order_status_catchup(spark, orders, fast, end).count() == 0


def test_refund_log_append_and_settlement(spark, scratch):
    placed = spark.createDataFrame([("o", dt.datetime(2025, 10, 1), Decimal("56.48"))], "order_id string, order_date timestamp_ntz, total decimal(10,2)")
    log = os.path.join(scratch, "status")
    refunds = os.path.join(scratch, "refunds")
    append_table(
        spark.createDataFrame(
            [(1, "o", "cancelled", dt.datetime(2025, 10, 3), None, None, None), (2, "o", "refunded", dt.datetime(2025, 10, 4, 12), None, None, None)],
            ORDER_STATUS_EVENTS,
        ),
        log,
        ORDER_STATUS_EVENTS,
    )
    first = settle_cancellations(spark, placed, log, refunds).collect()
    assert [(r.event_id, r.refund_amount, r.returned_items, r.reason) for r in first] == [(1, Decimal("56.48"), None, "customer_cancelled")]
    assert settle_cancellations(spark, placed, log, refunds).count() == 0

    items = spark.createDataFrame(
        [(1, "o", "A", "a", "c", 2, Decimal("19.99"))],
        "order_item_id long, order_id string, product_id string, product_name string, product_category string, quantity int, unit_price decimal(10,2)",
    )
    returns = spark.createDataFrame(
        [(9, "o", dt.datetime(2025, 10, 20), "defective", ["A"])],
        "event_id long, order_id string, event_date timestamp_ntz, reason string, product_ids array<string>",
    )
    stored = append_refunds(spark, order_ops.return_refunds(returns, items), refunds).collect()
    assert stored[0].event_id == 2 and stored[0].refund_amount == Decimal("39.98")
    assert '"refund_amount":39.98' in stored[0].returned_items
    assert spark.read.schema(REFUND_RETURN_EVENTS).parquet(refunds).count() == 2


def test_append_defaults_fill_missing_values(spark, scratch):
    path = os.path.join(scratch, "products")
    batch = spark.createDataFrame([("a", None), ("b", dt.datetime(2025, 1, 1))], "product_name string, created_at timestamp_ntz")
    numbered_schema = StructType([StructField("n", LongType())] + PRODUCTS.fields[1:])
    rows = append_with_ids(
        spark, batch, path, numbered_schema, defaults={"created_at": as_timestamp(dt.datetime(2025, 12, 1))}
    ).collect()
    assert sorted((r.product_name, r.created_at) for r in rows) == [
        ("a", dt.datetime(2025, 12, 1)),
        ("b", dt.datetime(2025, 1, 1)),
    ]
