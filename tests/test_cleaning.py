import pytest
from pyspark.sql import functions as F

from cartwheel import jobs
from cartwheel.plans import cleaning
from cartwheel.plans.cleaning import clean_session_events
from cartwheel.plans.layout import Warehouse
from cartwheel.schemas import RAW_TABLES
from cartwheel.sources.raw import read_raw
from cartwheel.sources.store import replace_table


def test_surplus_copies_are_set_aside_and_a_second_cleaning_removes_nothing(spark, scratch):
    # Made-up events: 3 and 4 repeat 1, NULLs included; 2 differs in one space.
    rows = [(i, None, "u", "s", "search", p) for i, p in [(1, "{}"), (2, "{ }"), (3, "{}"), (4, "{}")]]
    events = spark.createDataFrame(rows, RAW_TABLES["session_events"])
    clean = clean_session_events(spark, events, f"{scratch}/clean", f"{scratch}/surplus")
    assert {(r.event_id, r.copies) for r in clean.collect()} == {(1, 3), (2, 1)}
    assert {r.event_id for r in spark.read.parquet(f"{scratch}/surplus").collect()} == {3, 4}
    again = clean_session_events(spark, clean.drop("copies"), f"{scratch}/clean2", f"{scratch}/surplus2")
    assert again.count() == 2
    assert spark.read.parquet(f"{scratch}/surplus2").isEmpty()


def test_orphan_rows_are_kept_with_the_link_they_break(spark, odd_dir, scratch):
    links = jobs.broken_links(spark, odd_dir, scratch).collect()
    orphans = spark.read.parquet(Warehouse(scratch).quarantine("broken_links"))
    assert len(links) == 9
    assert orphans.count() == sum(r.orphan_rows for r in links) > 0
    for r in links:
        assert r.linked_rows + r.null_rows + r.orphan_rows == read_raw(spark, odd_dir, r.child_table).count()
    assert orphans.where(F.col("value").isNull() | F.col("row").isNull()).isEmpty()


@pytest.mark.parametrize("limit", [cleaning.BROADCAST_BYTES, 0])
def test_orphans_are_picked_without_sorting_rows(spark, scratch, monkeypatch, limit):
    # Made-up rows: a missing and a present session that repeat, one that differs in case, and NULLs on both sides.
    rows = {name: [] for name in RAW_TABLES}
    rows["login_events"] = [(i, None, "u1", s, "success", None, None) for i, s in enumerate(["s1", "s1", None])]
    named = [("u1", "s1"), ("u1", "s1"), ("u2", "s2"), ("u1", "s2"), (None, "S1"), ("u1", None)]
    rows["session_events"] = [(i, None, u, s, "search", "{}") for i, (u, s) in enumerate(named)]
    rows["signup_events"] = [(i, u, *[None] * 10) for i, u in enumerate(["u2", "u3", "u1"])]
    tables = {name: spark.createDataFrame(rows[name], schema) for name, schema in RAW_TABLES.items()}
    plans = []

    def replace(df, path):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        replace_table(df, path)

    monkeypatch.setattr(cleaning, "replace_table", replace)
    monkeypatch.setattr(cleaning, "BROADCAST_BYTES", limit)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        links = cleaning.broken_links(spark, tables, f"{scratch}/orphans").collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert {tuple(r) for r in links if r.linked_rows + r.null_rows + r.orphan_rows} == {
        ("session_events", "session_id", "login_events", 2, 1, 3),
        ("session_events", "user_id", "login_events", 4, 1, 1),
        ("signup_events", "user_id", "login_events", 1, 0, 2),
    }
    orphans = spark.read.parquet(f"{scratch}/orphans").select("child_table", "value").collect()
    assert sorted(map(tuple, orphans)) == [
        *[("session_events", v) for v in ("S1", "s2", "s2", "u2")], ("signup_events", "u2"), ("signup_events", "u3")
    ]
    assert len(plans) == 1 and "Sort" not in plans[0]
