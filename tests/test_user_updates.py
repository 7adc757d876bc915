"""The stored user dimension after batches in any order equals one built from all rows."""

import datetime as dt

import pytest

from cartwheel.operators.marts import dim_user
from cartwheel.plans import user_updates
from cartwheel.schemas import RAW_TABLES
from cartwheel.sources.store import conform

AS_OF = dt.datetime(2025, 12, 1)


def _rows(spark, table, rows):
    columns = {"signup_events": "user_id string, timestamp timestamp_ntz, country string",
               "login_events": "user_id string, timestamp timestamp_ntz", "shop_orders": "user_id string, order_date timestamp_ntz"}
    return conform(spark.createDataFrame(rows, columns[table]), RAW_TABLES[table])


def _batches(spark):
    """Made-up rows: a login before its signup, one day in two batches, rows without user or time."""
    day = lambda d, h=9: dt.datetime(2025, 10, d, h)
    first = ([("a", day(1), "US")], [("a", day(3)), ("b", day(2)), (None, day(2)), ("a", None)], [("b", day(9))])
    second = ([("b", day(5), None), ("a", day(7), "DE"), (None, None, None)], [("a", day(3, 20)), ("a", day(2)), ("c", day(4))], [("b", day(1)), ("a", None)])
    return [[_rows(spark, t, r) for t, r in zip(("signup_events", "login_events", "shop_orders"), batch)] for batch in (first, second)]


def _same(left, right):
    return sorted(map(str, left.collect())) == sorted(map(str, right.collect()))


@pytest.mark.parametrize("order", [(0, 1), (1, 0)])
def test_late_batches_end_in_a_full_rebuild(spark, scratch, order):
    batches = _batches(spark)
    for n in order:
        assert user_updates.merge_batch(spark, scratch, f"b{n}", *batches[n], AS_OF)
        assert not user_updates.merge_batch(spark, scratch, f"b{n}", *batches[n], AS_OF)
    whole = dim_user(*[a.unionByName(b) for a, b in zip(*batches)], AS_OF)
    assert _same(user_updates.stored_users(spark, scratch), whole)
    user_updates.compact_parts(spark, scratch, AS_OF)
    assert len(set(user_updates.merged_batches(spark, scratch).values())) == 1
    assert not user_updates.merge_batch(spark, scratch, "b0", *batches[0], AS_OF)
    assert _same(user_updates.stored_users(spark, scratch), whole)


def test_a_merge_that_breaks_off_can_run_again(spark, scratch, monkeypatch):
    first, second = _batches(spark)
    user_updates.merge_batch(spark, scratch, "b0", *first, AS_OF)
    monkeypatch.setattr(user_updates, "publish_version", lambda *_: (_ for _ in ()).throw(OSError("made-up failure")))
    with pytest.raises(OSError):
        user_updates.merge_batch(spark, scratch, "b1", *second, AS_OF)
    monkeypatch.undo()
    assert _same(user_updates.stored_users(spark, scratch), dim_user(*first, AS_OF))
    assert user_updates.merge_batch(spark, scratch, "b1", *second, AS_OF)
    assert _same(user_updates.stored_users(spark, scratch), dim_user(*[a.unionByName(b) for a, b in zip(first, second)], AS_OF))
