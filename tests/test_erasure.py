"""Erasure keeps every row and number, and nothing personal of the users who ask for it."""

import json

import pytest
from pyspark.sql import functions as F

from cartwheel.plans import erasure
from cartwheel.plans.erasure import PERSONAL_COLUMNS, erase_users, erasure_report, stored_tables, without_mac_address
from cartwheel.sources.raw import read_raw

# Made-up payloads, with the key first, in the middle, last, alone, repeated, null and as text in a value.
PAYLOADS = [
    '{"mac_address": "aa:bb", "os": "x"}',
    '{"os": "x" , "mac_address" : "aa\\"bb\\\\", "city": "K\\u00f6ln"}',
    '{"n": 1.50,"mac_address":null}',
    '{ "mac_address": 12 }',
    '{"mac_address":"a","mac_address":"b"}',
    '{"os": "the \\"mac_address\\": \\"aa\\", is wrong", "city": "mac_address"}',
    "{}",
    None,
]


def test_payload_loses_only_the_one_key(spark):
    rows = spark.createDataFrame([(x,) for x in PAYLOADS], "p string").select("p", without_mac_address(F.col("p")).alias("q"))
    for before, after in rows.collect():
        if before is None:
            assert after is None
            continue
        wanted = json.loads(before)
        wanted.pop("mac_address", None)
        assert json.loads(after) == wanted
    assert rows.where("p = q").count() == 2


def _users(df):
    return {r[0]: r[1] for r in df.collect()}


def test_erased_users_keep_their_rows_under_one_new_id(spark, odd_dir, scratch):
    old = {t: read_raw(spark, odd_dir, t) for t in PERSONAL_COLUMNS}
    asked = old["login_events"].where("user_id LIKE '%7'").select("user_id").unionByName(spark.sql("SELECT NULL AS user_id"))
    assert erase_users(spark, odd_dir, asked, scratch)
    new = {t: read_raw(spark, stored_tables(spark, scratch), t) for t in PERSONAL_COLUMNS}
    requested, renamed = {r[0] for r in asked.collect() if r[0]}, {}
    assert requested
    for table, personal in PERSONAL_COLUMNS.items():
        key = old[table].columns[0]
        after = {r[key]: r.asDict() for r in new[table].collect()}
        rows = old[table].collect()
        assert len(rows) == len(after)
        for row in map(lambda r: r.asDict(), rows):
            found = after[row[key]]
            if row["user_id"] in requested:
                assert renamed.setdefault(row["user_id"], found["user_id"]) == found["user_id"]
                assert all(found[c] is None for c in personal)
                assert "mac_address" not in (found.get("parameters") or "")
                changed = {"user_id", *personal, *(["parameters"] if table == "login_events" else [])}
                assert all(found[c] == row[c] for c in row if c not in changed)
            else:
                assert found == row
    assert len(set(renamed.values())) == len(renamed) and not set(renamed.values()) & set(renamed)

    before = stored_tables(spark, scratch)
    assert not erase_users(spark, odd_dir, asked, scratch)
    assert stored_tables(spark, scratch) == before
    erased = spark.createDataFrame([(x,) for x in renamed.values()], "user_id string")
    assert not erase_users(spark, odd_dir, erased, scratch)


def test_a_run_that_breaks_off_changes_nothing(spark, odd_dir, scratch, monkeypatch):
    user = read_raw(spark, odd_dir, "shop_orders").where("user_id IS NOT NULL").select("user_id").limit(1)
    nobody = spark.createDataFrame([], "user_id string")
    assert erase_users(spark, odd_dir, nobody, scratch)
    report = sorted(erasure_report(spark, scratch).collect())
    assert all(r.erased_rows == 0 for r in report)

    def fail_at_orders(rows, table):
        if table == "shop_orders":
            raise OSError("made-up failure")
        return rows

    monkeypatch.setattr(erasure, "clustered", fail_at_orders)
    with pytest.raises(OSError):
        erase_users(spark, odd_dir, user, scratch)
    assert sorted(erasure_report(spark, scratch).collect()) == report
    monkeypatch.undo()
    assert erase_users(spark, odd_dir, user, scratch)
    after = sorted(erasure_report(spark, scratch).collect())
    assert [(r.row_count, r.user_count) for r in after] == [(r.row_count, r.user_count) for r in report]
    assert sum(r.erased_rows for r in after) > 0
