import datetime as dt
import json
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cartwheel.operators import sessions
from cartwheel.operators.ordered import deal_in_order

EVENTS = "event_id long, timestamp timestamp_ntz, user_id string, session_id string, event_type string, parameters string"
T0 = dt.datetime(2025, 10, 1, 12)


def _event(eid, minute, session, kind, product, qty, price=None):
    payload = {"product_id": product, "product_name": f"name {product}", "quantity": qty}
    if price is not None:
        payload["product_price"] = price
    ts = None if minute is None else T0 + dt.timedelta(minutes=minute)
    return (eid, ts, "u1", session, kind, json.dumps(payload))


def _replay(events):
    """Plain list model: apply events in (time, id) order, NULL times last."""
    cart = []
    for eid, ts, _, _, kind, params in sorted(events, key=lambda e: (e[1] is None, e[1] or T0, e[0])):
        p = json.loads(params)
        if kind == "add_to_cart":
            cart.append((p["product_id"], p["quantity"]))
        else:
            for i, line in enumerate(cart):
                if line == (p["product_id"], p["quantity"]):
                    del cart[i]
                    break
    return cart


def test_worked_cart(spark):
    rows = [
        _event(1, 0, "s1", "add_to_cart", "A", 1, 10.0),
        _event(2, 1, "s1", "add_to_cart", "B", 1, 20.0),
        _event(3, 2, "s1", "add_to_cart", "A", 1, 10.0),
        _event(4, 3, "s1", "remove_from_cart", "A", 1),
        (5, T0, "u1", "s2", "page_view", None),
        (6, T0, "u1", "s3", "add_to_cart", "{not json"),
    ]
    carts = {r.session_id: r for r in sessions.cart_state(spark.createDataFrame(rows, EVENTS)).collect()}
    assert [line.product_id for line in carts["s1"].cart] == ["B", "A"]
    assert carts["s1"].line_count == 2
    assert carts["s2"].cart == [] and carts["s3"].line_count == 0


def test_checkout_summary_counts_lines_not_units(spark):
    rows = [
        _event(1, 0, "s1", "add_to_cart", "A", 2, 19.99),
        _event(2, 1, "s1", "add_to_cart", "B", 1, 12.99),
        _event(3, 2, "s2", "add_to_cart", "C", 1, None),
    ]
    summary = {r.session_id: r for r in sessions.checkout_summary(
            sessions.surviving_cart_lines(sessions.cart_events(spark.createDataFrame(rows, EVENTS)))
        ).collect()}
    assert summary["s1"].items_count == 2 and summary["s1"].cart_total == Decimal("52.97")
    assert summary["s2"].cart_total is None


cart_event = st.tuples(
    st.sampled_from(["s1", "s2", "s3"]),
    st.sampled_from(["add_to_cart", "add_to_cart", "remove_from_cart"]),
    st.sampled_from(["A", "B"]),
    st.integers(min_value=1, max_value=2),
    st.one_of(st.none(), st.integers(min_value=0, max_value=5)),
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(cart_event, min_size=1, max_size=30))
def test_cart_matches_list_replay(spark, drawn):
    rows = [_event(i, minute, s, kind, p, q, 1.0) for i, (s, kind, p, q, minute) in enumerate(drawn)]
    got = {
        r.session_id: [(line.product_id, line.quantity) for line in r.cart]
        for r in sessions.cart_state(spark.createDataFrame(rows, EVENTS).repartition(3)).collect()
    }
    for session in {r[3] for r in rows}:
        assert got[session] == _replay([r for r in rows if r[3] == session]), session


def test_one_large_cart_is_spread_over_tasks(spark):
    # A made-up cart of one session, product and quantity.
    rows = [_event(i, i // 50, "s1", "remove_from_cart" if i % 3 == 2 else "add_to_cart", "A", 1, 1.0) for i in range(3000)]
    events = spark.createDataFrame(rows, EVENTS)
    lines = sessions._steps(sessions.cart_events(events))
    dealt = deal_in_order(lines, sessions._GROUP, [F.col("timestamp"), F.col("event_id")])
    assert dealt.select("_part").distinct().count() > 3
    cart = sessions.cart_state(events).first()
    assert [(x.product_id, x.quantity) for x in cart.cart] == _replay(rows)


def test_search_counts_match_brute_force(spark):
    # Made-up catalog names and searches covering case, spaces, accents and short queries.
    names = ["Red Backpack ", "  backpack  deluxe", "Café Keypad", None, "ÜBER bolt", "bolt", "Bolt Cutter", "ab"]
    products = spark.createDataFrame(
        [(f"PROD_{i:04d}", n) for i, n in enumerate(names)], "product_id string, product_name string"
    )
    queries = [" backpack ", "BOLT", "é", "", None, "ab", "xyz", "café keypad", "e", "über", "  b", "backpack"]
    events = spark.createDataFrame(
        [(i, T0, "u", "s", "search", json.dumps({"search_query": q, "results_count": 7})) for i, q in enumerate(queries)]
        + [(100, T0, "u", "s", "search", None)],
        EVENTS,
    )
    got = {r.event_id: r.result_count for r in sessions.search_result_counts(events, products).collect()}
    for i, q in enumerate(queries):
        expected = None if q is None else sum(1 for n in names if n is not None and q.lower() in n.lower())
        assert got[i] == expected, q
    assert got[100] is None


def test_order_lines_and_purchase_check(spark):
    purchase = {
        "order_id": "O1",
        "order_contents": [
            {"product_id": "A", "product_name": "a", "product_category": "c", "quantity": 2, "price": 2.675},
            {"product_id": "B", "product_name": "b", "product_category": "c", "quantity": 1, "price": 5},
        ],
    }
    events = spark.createDataFrame(
        [(1, T0, "u", "s", "purchase", json.dumps(purchase)), (2, T0, "u", "s", "purchase", json.dumps(purchase))], EVENTS
    )
    lines = sessions.order_lines(events).orderBy("event_id", "position").collect()
    assert [(r.event_id, r.position, r.unit_price, r.line_total) for r in lines] == [
        (1, 1, Decimal("2.68"), Decimal("5.36")),
        (1, 2, Decimal("5.00"), Decimal("5.00")),
        (2, 1, Decimal("2.68"), Decimal("5.36")),
        (2, 2, Decimal("5.00"), Decimal("5.00")),
    ]
    items = spark.createDataFrame(
        [("O1", "A", 2, Decimal("2.68")), ("O1", "B", 1, Decimal("5.00")), ("O2", "A", 1, Decimal("1.00"))],
        "order_id string, product_id string, quantity int, unit_price decimal(10,2)",
    )
    check = {r.order_id: r for r in sessions.purchase_line_check(events, items).collect()}
    assert (check["O1"].announced_lines, check["O1"].stored_lines, check["O1"].matches) == (2, 2, True)
    assert (check["O2"].announced_lines, check["O2"].matches) == (0, False)
