import datetime as dt
import json
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from cartwheel.plans.layout import Warehouse, ensure_raw_tables
from cartwheel.schemas import LOGIN_EVENTS, RAW_TABLES
from cartwheel.sources.ids import append_with_ids, assign_ids, key_violations
from cartwheel.sources.ingest import raw_ingest
from cartwheel.sources.raw import read_raw
from cartwheel.sources.store import append_table, read_table


def test_assign_ids_is_dense_and_ordered_across_partitions(spark):
    rows = [(i % 7, f"u{i % 5}", i) for i in range(200)] + [(None, "u1", 1000), (3, "u2", 1001), (3, "u2", 1001)]
    df = spark.createDataFrame(rows, "t int, u string, v int").repartition(9)
    out = assign_ids(df, [F.col("t").asc_nulls_first(), F.col("u"), F.col("v")], start=41).collect()
    ids = sorted(r.new_id for r in out)
    assert ids == list(range(42, 42 + len(rows)))
    by_id = [(r.t, r.u, r.v) for r in sorted(out, key=lambda r: r.new_id)]
    expected = sorted(rows, key=lambda r: (r[0] is not None, r[0] if r[0] is not None else 0, r[1], r[2]))
    assert by_id == expected


def test_append_continues_keys_and_casts(spark, scratch):
    path = os.path.join(scratch, "login_events")
    first = spark.createDataFrame(
        [(5, dt.datetime(2025, 10, 1), "u1", "s1", "success", None, None), (9, None, "u2", None, "failed", None, "{}")],
        LOGIN_EVENTS,
    )
    append_table(first, path, LOGIN_EVENTS)
    batch = spark.createDataFrame([("u3", "success"), ("u3", "success"), ("u4", "failed")], "user_id string, status string")
    append_with_ids(spark, batch, path, LOGIN_EVENTS)
    table = read_table(spark, path, LOGIN_EVENTS)
    new = table.where("event_id > 9").collect()
    assert sorted(r.event_id for r in new) == [10, 11, 12]
    assert all(r.timestamp is None and r.parameters is None for r in new)
    assert table.count() == 5
    append_with_ids(spark, spark.createDataFrame([], "user_id string"), path, LOGIN_EVENTS)
    assert read_table(spark, path, LOGIN_EVENTS).count() == 5


def test_key_violations_counts_repeats_and_null_parts(spark):
    df = spark.createDataFrame(
        [("P1", 1), ("P1", 1), ("P2", 1), (None, 1), (None, 1), ("P3", None)], "product_id string, date_key int"
    )
    got = {(r.product_id, r.date_key): r.occurrences for r in key_violations(df, ["product_id", "date_key"]).collect()}
    assert got == {("P1", 1): 2, (None, 1): 2, ("P3", None): 1}


def _write_raw(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))


def test_raw_ingest_quarantines_bad_keys_and_json(spark, scratch):
    source = os.path.join(scratch, "landing")
    # Made-up rows for the test: a repeated key, a NULL key and text that is not JSON.
    logins = [
        (1, None, "u1", None, "success", None, '{"os": "ios"}'),
        (2, None, "u1", None, "success", None, "null"),
        (2, None, "u2", None, "success", None, "{}"),
        (None, None, "u3", None, "failed", None, None),
        (4, None, "u4", None, "failed", None, "{not json"),
    ]
    _write_raw(spark, source, "login_events", logins, LOGIN_EVENTS)
    warehouse = Warehouse(os.path.join(scratch, "warehouse"))
    for _ in range(2):
        report = {r.table_name: r for r in raw_ingest(spark, source, warehouse, ("login_events",)).collect()}
        row = report["login_events"]
        assert (row.rows_read, row.rows_loaded, row.rows_quarantined) == (5, 1, 4)
    bad = spark.read.parquet(warehouse.quarantine("login_events")).collect()
    reasons = sorted(r.reject_reason for r in bad)
    assert reasons == ["invalid json in parameters", "null key", "repeated key", "repeated key"]


def test_ingest_clusters_event_tables_by_time(spark, scratch, sf001):
    warehouse = Warehouse(os.path.join(scratch, "warehouse"))
    raw_ingest(spark, sf001, warehouse, ("login_events",)).collect()
    folder = warehouse.raw("login_events")
    files = sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))
    assert files
    previous_max = None
    for name in files:
        times = pq.read_table(os.path.join(folder, name), columns=["timestamp"]).column(0).to_pylist()
        present = [t for t in times if t is not None]
        assert times[: len(times) - len(present)] == [None] * (len(times) - len(present))
        assert present == sorted(present)
        if present and previous_max is not None:
            assert previous_max <= present[0]
        previous_max = present[-1] if present else previous_max


def test_ensure_raw_tables_creates_empty_typed_tables_once(spark, scratch):
    warehouse = Warehouse(os.path.join(scratch, "warehouse"))
    ensure_raw_tables(spark, warehouse)
    append_table(spark.createDataFrame([(1, None, "u", None, "success", None, None)], LOGIN_EVENTS),
                 warehouse.raw("login_events"), LOGIN_EVENTS)
    ensure_raw_tables(spark, warehouse)
    for name, schema in RAW_TABLES.items():
        table = read_raw(spark, warehouse.raw_dir(), name)
        assert table.schema == schema
        assert table.count() == (1 if name == "login_events" else 0)
