import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from cartwheel.operators import orders
from cartwheel.operators.ordered import deal_in_order
from cartwheel.schemas import ORDER_STATUS_EVENTS

AS_OF = dt.datetime(2025, 10, 10, 12)
ORDERS = "order_id string, order_date timestamp_ntz, total decimal(10,2)"


def _status(spark, rows):
    return spark.createDataFrame(
        [(i + 1, o, s, ts, None, None, None) for i, (o, s, ts) in enumerate(rows)], ORDER_STATUS_EVENTS
    )


def _fixture(spark):
    placed = spark.createDataFrame(
        [
            ("a", dt.datetime(2025, 10, 9, 8), Decimal("10.00")),
            ("b", dt.datetime(2025, 10, 7, 9), Decimal("10.00")),
            ("c", dt.datetime(2025, 9, 20), Decimal("10.00")),
            ("d", dt.datetime(2025, 10, 11), Decimal("10.00")),
            ("e", dt.datetime(2025, 9, 20), Decimal("10.00")),
        ],
        ORDERS,
    )
    status = _status(
        spark,
        [
            ("b", "processing", dt.datetime(2025, 10, 8, 13)),
            ("b", "shipped", dt.datetime(2025, 10, 11)),
            ("c", "delivered", dt.datetime(2025, 10, 1)),
            ("c", "final", dt.datetime(2025, 10, 15)),
            ("e", "delivered", dt.datetime(2025, 9, 26, 12)),
        ],
    )
    return placed, status


def test_open_orders_worked_cases(spark):
    placed, status = _fixture(spark)
    got = {r.order_id: r for r in orders.open_orders(placed, status, AS_OF).collect()}
    assert set(got) == {"a", "b", "e"}
    assert (got["a"].current_status, got["a"].status_timestamp) == ("new", None)
    assert got["b"].current_status == "processing"
    at_time = {r.order_id: r.current_status for r in orders.open_orders(placed, status, AS_OF, point_in_time=True).collect()}
    assert at_time["c"] == "delivered"


def test_ageing_and_clock_driven_steps(spark):
    placed, status = _fixture(spark)
    open_now = orders.open_orders(placed, status, AS_OF)
    ageing = {r.order_id: r for r in orders.order_ageing(open_now, AS_OF).collect()}
    assert (ageing["b"].days_elapsed, ageing["b"].min_wait_days, ageing["b"].next_step_due) == (1, 1, True)
    assert (ageing["a"].days_elapsed, ageing["a"].next_step_due) == (None, True)
    steps = {r.order_id: (r.status, r.timestamp) for r in orders.advance_orders(open_now, AS_OF).collect()}
    assert steps == {"a": ("placed", dt.datetime(2025, 10, 9, 8)), "e": ("final", dt.datetime(2025, 10, 10, 12))}


def test_transitions_flag_illegal_steps_and_bounds(spark):
    placed = spark.createDataFrame([("o", dt.datetime(2025, 10, 1), Decimal("56.48"))], ORDERS)
    status = _status(
        spark,
        [
            ("o", "placed", dt.datetime(2025, 10, 1)),
            ("o", "shipped", dt.datetime(2025, 10, 3, 6)),
            ("o", "cancelled", dt.datetime(2025, 10, 4)),
            ("o", "refunded", dt.datetime(2025, 10, 5, 2)),
            ("x", "placed", dt.datetime(2025, 10, 5)),
        ],
    )
    got = {r.status: r for r in orders.status_transitions(status, placed).where("order_id = 'o'").collect()}
    assert (got["placed"].previous_status, got["placed"].hours_taken, got["placed"].in_bounds) == ("new", 0.0, True)
    assert (got["shipped"].allowed, got["shipped"].in_bounds) == (False, None)
    assert (got["refunded"].previous_status, got["refunded"].allowed, got["refunded"].in_bounds) == ("cancelled", True, True)
    unknown = orders.status_transitions(status, placed).where("order_id = 'x'").first()
    assert unknown.hours_taken is None and unknown.in_bounds is None
    refunds = orders.cancellation_refunds(status, placed).collect()
    assert [(r.refund_amount, r.reason, r.event_date) for r in refunds] == [
        (Decimal("56.48"), "customer_cancelled", dt.datetime(2025, 10, 5, 2))
    ]


def test_price_orders_worked_example(spark):
    items = spark.createDataFrame(
        [("o", 2, Decimal("19.99")), ("o", 1, Decimal("12.99"))], "order_id string, quantity int, unit_price decimal(10,2)"
    )
    terms = spark.createDataFrame([("o", Decimal("0.10"), Decimal("5.00"))], "order_id string, rate decimal(3,2), shipping decimal(10,2)")
    r = orders.price_orders(items, terms).first()
    assert (r.subtotal, r.discount_amount, r.tax, r.total) == (
        Decimal("52.97"), Decimal("5.30"), Decimal("3.81"), Decimal("56.48"))


def test_return_refunds_list_lines_by_item_id(spark):
    items = spark.createDataFrame(
        [
            (3, "o", "A", "a", "c", 2, Decimal("19.99")),
            (1, "o", "A", "a", "c", 1, Decimal("18.00")),
            (2, "o", "B", "b", "c", 1, Decimal("12.99")),
        ],
        "order_item_id long, order_id string, product_id string, product_name string, product_category string, "
        "quantity int, unit_price decimal(10,2)",
    )
    returns = spark.createDataFrame(
        [(7, "o", dt.datetime(2025, 10, 20), "defective", ["A", "A"]), (8, "o", dt.datetime(2025, 10, 21), "x", ["Z"])],
        "event_id long, order_id string, event_date timestamp_ntz, reason string, product_ids array<string>",
    )
    got = orders.return_refunds(returns, items).collect()
    assert len(got) == 1
    assert got[0].refund_amount == Decimal("57.98")
    assert [(x.quantity, x.refund_amount) for x in got[0].returned_items] == [(1, Decimal("18.00")), (2, Decimal("39.98"))]


def test_one_large_order_is_spread_over_tasks(spark):
    # A made-up order whose events all have one of two times.
    base = dt.datetime(2025, 10, 1)
    names = ["processing", "shipped", "delivered"]
    status = _status(spark, [("o", names[i % 3], base + dt.timedelta(hours=i // 2000)) for i in range(4000)])
    dealt = deal_in_order(status, ["order_id"], [F.col("timestamp"), F.col("status_event_id")])
    assert dealt.select("_part").distinct().count() > 3
    rows = orders.previous_events(status).orderBy("timestamp", "status_event_id").collect()
    assert [r._prev_status for r in rows] == [None, *[r.status for r in rows[:-1]]]


def test_previous_status_at_equal_times(spark):
    placed = spark.createDataFrame([("o", dt.datetime(2025, 10, 1), Decimal("1.00"))], ORDERS)
    base = dt.datetime(2025, 10, 1, 0, 0, 30)
    status = _status(
        spark,
        [
            ("o", "placed", base),
            ("o", "processing", base),
            ("o", "shipped", base + dt.timedelta(seconds=20)),
            ("o", "delivered", base + dt.timedelta(minutes=5)),
            ("o", "final", base + dt.timedelta(days=14)),
        ],
    )
    got = [(r.previous_status, r.status) for r in orders.status_transitions(status, placed).orderBy("status_event_id").collect()]
    assert got == [("new", "placed"), ("placed", "processing"), ("processing", "shipped"), ("shipped", "delivered"), ("delivered", "final")]
