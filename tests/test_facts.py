"""Fact tables and reports on small made-up tables, with results worked out by hand."""

import datetime as dt
import json
from decimal import Decimal

from cartwheel.operators import facts, reports


def day(d: int, hour: int = 0, minute: int = 0) -> dt.datetime:
    return dt.datetime(2025, 10, d, hour, minute)


def date(d: int) -> dt.date:
    return dt.date(2025, 10, d)


def rows(df) -> set:
    found = [tuple(r) for r in df.collect()]
    assert len(set(found)) == len(found)
    return set(found)


def test_order_facts(spark):
    orders = spark.createDataFrame(
        [
            ("o2", "u", day(1), None),
            ("o1", "u", day(1), Decimal("50.00")),
            ("o3", "u", None, Decimal("20.00")),
            ("o4", None, day(2), Decimal("5.00")),
        ],
        "order_id string, user_id string, order_date timestamp_ntz, total decimal(10,2)",
    )
    items = spark.createDataFrame([("o1", 2), ("o1", 2), ("o1", None), ("gone", 9)], "order_id string, quantity int")
    status = spark.createDataFrame(
        [
            (1, "o1", "placed", day(1)),
            (3, "o1", "shipped", day(3)),
            (2, "o1", "shipped", day(2)),
            (5, "o1", "delivered", day(5)),
            (4, "o1", "refunded", day(5)),
            (6, "o1", "final", day(11)),
            (7, "o2", "shipped", None),
        ],
        "status_event_id long, order_id string, status string, timestamp timestamp_ntz",
    )
    refunds = spark.createDataFrame(
        [("o1", day(5), Decimal("10.00")), ("o1", day(6), None), ("o1", day(11), Decimal("3.00"))],
        "order_id string, event_date timestamp_ntz, refund_amount decimal(10,2)",
    )
    assert rows(facts.order_facts(orders, items, status, refunds, day(10))) == {
        ("o1", "u", day(1), 1, 3, 4, "delivered", day(2), day(5), 50, 10, 40),
        ("o2", "u", day(1), 2, 0, 0, "new", None, None, None, 0, None),
        ("o3", "u", None, 3, 0, 0, "new", None, None, 20, 0, 20),
        ("o4", None, day(2), None, 0, 0, "new", None, None, 5, 0, 5),
    }


def test_session_facts(spark):
    columns = "event_id long, timestamp timestamp_ntz, user_id string, session_id string, {} string, parameters string"
    logins = spark.createDataFrame(
        [
            (1, day(1, 9), "u1", "s1", "success", '{"device_type": "mobile", "country": "US"}'),
            (2, day(1, 8), "u1", "s1", "success", '{"device_type": "browser", "country": null}'),
            (3, day(1, 7), "u1", "s1", "failed", '{"device_type": "tablet"}'),
            (4, None, "u2", "s2", "success", None),
            (5, day(1), "u2", None, "success", None),
        ],
        columns.format("status"),
    )
    viewed = '{"product_id": "p1"}'
    events = spark.createDataFrame(
        [
            (1, day(1, 9, 5), "u1", "s1", "search", None),
            (2, day(1, 9, 10), "u1", "s1", "product_view", viewed),
            (3, day(1, 9, 10), "u1", "s1", "product_view", viewed),
            (4, None, "u1", "s1", "product_view", None),
            (5, day(1, 9, 30), "u1", "s1", "purchase", viewed),
            (6, day(2, 9), "u1", "s1", "review_submit", viewed),
            (7, day(1, 10), "late", "s3", "page_view", None),
            (8, day(1, 9, 59), "first", "s3", "page_view", None),
            (9, day(1), "u1", None, "page_view", None),
        ],
        columns.format("event_type"),
    )
    orders = spark.createDataFrame(
        [("s1", Decimal("10.00")), ("s1", None), ("unseen", Decimal("1.00")), (None, Decimal("1.00"))],
        "session_id string, total decimal(10,2)",
    )
    assert rows(facts.session_facts(logins, events, orders)) == {
        ("s1", "u1", day(1, 8), "browser", None, 6, day(1, 9, 5), day(1, 9, 30), 1, 1, 2, 10),
        ("s2", "u2", None, None, None, 0, None, None, 0, 0, 0, 0),
        ("s3", "first", None, None, None, 2, day(1, 9, 59), day(1, 10), 0, 0, 0, 0),
    }


def test_product_performance(spark):
    products = spark.createDataFrame([("p1", "Kettle"), ("p2", "Cup")], "product_id string, product_name string")

    def event(session, kind, **payload):
        return session, kind, json.dumps({"product_id": "p1"} | payload)

    events = spark.createDataFrame(
        [
            event("s1", "product_view"),
            event("s1", "product_view"),
            event("s2", "product_view"),
            event(None, "product_view"),
            event("s1", "add_to_cart"),
            event("s1", "remove_from_cart"),
            event("s1", "review_submit", rating=4),
            event(None, "review_submit", rating=5),
            event("s1", "review_submit"),
            ("s1", "product_view", None),
        ],
        "session_id string, event_type string, parameters string",
    )
    items = spark.createDataFrame(
        [
            ("o1", "p1", 2, Decimal("3.00")),
            ("o1", "p1", 1, Decimal("3.00")),
            ("o2", "p1", None, Decimal("3.00")),
            (None, "p1", 1, Decimal("1.00")),
            ("o2", "p3", 1, Decimal("7.50")),
            ("o2", None, 1, Decimal("9.00")),
        ],
        "order_id string, product_id string, quantity int, unit_price decimal(10,2)",
    )
    returned = '[{"product_id": "p1", "quantity": 1}, {"product_id": "p1", "quantity": 2}, {"product_id": "p2"}]'
    refunds = spark.createDataFrame(
        [("return", returned), ("refund", returned), ("return", None)], "event_type string, returned_items string"
    )
    assert rows(facts.product_performance(products, events, items, refunds)) == {
        ("p1", "Kettle", 2, 1, 2, 4, 10, 3, 2, 4.5),
        ("p2", "Cup", 0, 0, 0, 0, 0, 0, 0, None),
        ("p3", None, 0, 0, 1, 1, Decimal("7.50"), 0, 0, None),
    }


def test_signup_retention(spark):
    # 6, 13 and 20 October 2025 are Mondays.
    columns = "user_id string, timestamp timestamp_ntz"
    signups = spark.createDataFrame(
        [("a", day(8)), ("a", day(20)), ("b", day(12, 23, 59)), ("c", day(13)), (None, day(8)), ("d", None)], columns
    )
    logins = spark.createDataFrame(
        [("a", day(7)), ("a", day(7)), ("b", day(20)), ("c", day(6)), ("c", day(14)), ("e", day(14)), ("b", None)], columns
    )
    assert rows(facts.signup_retention(signups, logins)) == {
        (date(6), 0, 2, 1, 0.5),
        (date(6), 1, 2, 0, 0.0),
        (date(6), 2, 2, 1, 0.5),
        (date(13), 0, 1, 1, 1.0),
        (date(13), 1, 1, 0, 0.0),
    }


def test_product_price_history(spark):
    one, two = Decimal("1.00"), Decimal("2.00")
    snapshot = spark.createDataFrame(
        [("p", one, date(1)), ("p", one, date(2)), ("p", one, date(2)), ("p", two, date(2)), ("p", one, date(4)), ("p", None, date(1))],
        "product_id string, product_price decimal(10,2), date_key date",
    )
    assert rows(facts.product_price_history(snapshot)) == {
        ("p", one, date(1), date(2)),
        ("p", one, date(4), date(4)),
        ("p", two, date(2), date(2)),
        ("p", None, date(1), date(1)),
    }


def test_bought_together(spark):
    baskets = {"o1": ["a", "b", "b"], "o2": ["c", "b", "a"], "o3": ["a"], "o4": [None], None: ["a", "c"]}
    items = spark.createDataFrame([(o, p) for o, ps in baskets.items() for p in ps], "order_id string, product_id string")
    assert rows(facts.bought_together(items)) == {
        ("a", "b", 2, 3, 2, 1.0),
        ("a", "c", 1, 3, 1, 1.0),
        ("b", "c", 1, 2, 1, 1.5),
    }


def test_daily_revenue(spark):
    money = [Decimal(x) for x in ("10.00", "1.00", "0.80", "5.00", "14.80")]
    orders = spark.createDataFrame(
        [(day(1, 23, 59), *money), (day(1), money[0], None, None, None, None), (None, *money)],
        "order_date timestamp_ntz, subtotal decimal(10,2), discount_amount decimal(10,2), tax decimal(10,2), "
        "shipping decimal(10,2), total decimal(10,2)",
    )
    refunds = spark.createDataFrame(
        [(day(1), Decimal("4.80")), (day(3), Decimal("2.00")), (day(3), None), (None, Decimal("9.00"))],
        "event_date timestamp_ntz, refund_amount decimal(10,2)",
    )
    assert rows(reports.daily_revenue(orders, refunds)) == {
        (date(1), 2, 20, 1, Decimal("0.80"), 5, Decimal("14.80"), Decimal("4.80"), 10),
        (date(3), 0, 0, 0, 0, 0, 0, 2, -2),
    }


def test_session_funnel(spark):
    events = spark.createDataFrame(
        [
            ("s1", day(1, 23, 50), "product_view"),
            ("s1", day(2, 0, 10), "purchase"),
            ("s1", day(2, 0, 10), "purchase"),
            ("s2", day(2), "page_view"),
            (None, day(2), "purchase"),
            ("s3", None, "purchase"),
        ],
        "session_id string, timestamp timestamp_ntz, event_type string",
    )
    assert rows(reports.session_funnel(events)) == {(date(1), 1, 1, 0, 0, 1), (date(2), 1, 0, 0, 0, 0)}
