"""Streaming jobs on small landed files: late rows, restarts and retractions."""

import datetime as dt
import json
import os

from cartwheel.schemas import LOGIN_EVENTS, ORDER_STATUS_EVENTS, SESSION_EVENTS, SIGNUP_EVENTS
from cartwheel.sources.store import compact_changes, write_changes
from cartwheel.streaming import jobs as streams
from cartwheel.streaming.common import raw_stream

T0 = dt.datetime(2025, 10, 1, 12)


def _land(spark, landing, table, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(os.path.join(landing, table))


def test_latest_status_ignores_an_earlier_event_arriving_late(spark, scratch):
    landing, sink, ckpt = (os.path.join(scratch, x) for x in ("landing", "sink", "ckpt"))
    _land(spark, landing, "order_status_events", [(1, "o", "shipped", T0, None, None, None), (2, "p", "placed", None, None, None, None)], ORDER_STATUS_EVENTS)
    streams.stream_latest_status(raw_stream(spark, landing, "order_status_events"), sink, ckpt)
    _land(spark, landing, "order_status_events", [(3, "o", "placed", T0 - dt.timedelta(days=1), None, None, None), (4, "p", "placed", T0, None, None, None)], ORDER_STATUS_EVENTS)
    streams.stream_latest_status(raw_stream(spark, landing, "order_status_events"), sink, ckpt)
    got = {r.order_id: r.status_event_id for r in streams.read_latest_status(spark, sink).collect()}
    assert got == {"o": 1, "p": 4}


def test_daily_logins_count_late_rows_once(spark, scratch):
    landing, sink, ckpt = (os.path.join(scratch, x) for x in ("landing", "sink", "ckpt"))
    day1, day2 = T0, T0 + dt.timedelta(days=1)
    _land(spark, landing, "login_events", [(1, day2, "u1", None, "success", None, None), (2, day2, None, None, "failed", None, None)], LOGIN_EVENTS)
    streams.stream_daily_logins(raw_stream(spark, landing, "login_events"), sink, ckpt)
    _land(spark, landing, "login_events", [(3, day1, "u1", None, "success", None, None), (4, day2, "u1", None, "success", None, None)], LOGIN_EVENTS)
    streams.stream_daily_logins(raw_stream(spark, landing, "login_events"), sink, ckpt)
    streams.stream_daily_logins(raw_stream(spark, landing, "login_events"), sink, ckpt)
    got = {r.event_date: (r.events, r.unique_users) for r in streams.read_daily_logins(spark, sink).collect()}
    assert got == {day1.date(): (1, 1), day2.date(): (3, 1)}


def test_signup_arriving_later_retracts_the_user(spark, scratch):
    landing, sink, ckpt = (os.path.join(scratch, x) for x in ("landing", "sink", "ckpt"))
    _land(spark, landing, "login_events", [(1, T0, "u1", None, "success", None, None), (2, T0, "u2", None, "success", None, None)], LOGIN_EVENTS)
    _land(spark, landing, "signup_events", [(1, None, T0, None, None, None, None, None, None, None, None, None)], SIGNUP_EVENTS)

    def run():
        streams.stream_users_without_signup(
            raw_stream(spark, landing, "login_events"), raw_stream(spark, landing, "signup_events"), sink, ckpt
        )

    run()
    assert {r.user_id for r in streams.read_users_without_signup(spark, sink).collect()} == {"u1", "u2"}
    _land(spark, landing, "signup_events", [(2, "u2", T0, None, None, None, None, None, None, None, None, None)], SIGNUP_EVENTS)
    run()
    assert {r.user_id for r in streams.read_users_without_signup(spark, sink).collect()} == {"u1"}


def test_cart_stream_replays_a_late_remove_in_time_order(spark, scratch):
    landing, sink, ckpt = (os.path.join(scratch, x) for x in ("landing", "sink", "ckpt"))

    def ev(eid, minutes, kind, product):
        return (eid, T0 + dt.timedelta(minutes=minutes), "u", "s1", kind,
                json.dumps({"product_id": product, "product_name": product, "quantity": 1, "product_price": 1.5}))

    _land(spark, landing, "session_events", [ev(1, 0, "add_to_cart", "A"), ev(2, 2, "add_to_cart", "A")], SESSION_EVENTS)
    streams.stream_cart_state(raw_stream(spark, landing, "session_events"), sink, ckpt)
    # The remove happened between the two adds but arrives last.
    _land(spark, landing, "session_events", [ev(3, 1, "remove_from_cart", "A"), ev(4, 3, "add_to_cart", "B")], SESSION_EVENTS)
    streams.stream_cart_state(raw_stream(spark, landing, "session_events"), sink, ckpt)
    cart = streams.read_cart_state(spark, sink).first()
    assert [line.product_id for line in cart.cart] == ["A", "B"] and cart.line_count == 2


def _files(folder):
    return {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, names in os.walk(folder) for f in names}


def test_a_small_batch_leaves_old_files_in_place_and_a_replay_changes_nothing(spark, scratch):
    schema = streams.CURRENT_STATUS
    first = spark.createDataFrame([(f"o{i}", "placed", T0, i) for i in range(50)], schema)
    second = spark.createDataFrame([("o1", "shipped", T0, 100), (None, "placed", T0, 101)], schema)

    def statuses():
        return sorted((r.order_id or "", r.status) for r in streams.read_latest_status(spark, scratch).collect())

    assert statuses() == []
    write_changes(first, 0, scratch, schema)
    old = _files(scratch)
    write_changes(second, 1, scratch, schema)
    assert old.items() <= _files(scratch).items()
    current = statuses()
    assert len(current) == 51 and ("o1", "shipped") in current
    write_changes(second, 1, scratch, schema)
    assert statuses() == current
    compact_changes(spark, scratch, ["order_id"], schema)
    assert statuses() == current
    write_changes(spark.createDataFrame([("o2", "final", T0, 102)], schema), 2, scratch, schema)
    assert ("o2", "final") in statuses() and len(statuses()) == 51
