"""Jobs that append rows: a second run on the same warehouse adds nothing."""

import pytest
from pyspark.sql import functions as F

from cartwheel import jobs
from cartwheel.plans import nightly
from cartwheel.plans.layout import Warehouse
from cartwheel.schemas import RAW_TABLES
from cartwheel.sources.raw import read_raw


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
@pytest.mark.parametrize("name", ["advance_orders", "order_status_catchup", "infer_signups"])
def test_second_run_appends_nothing(spark, scratch, request, folder, name):
    tables = request.getfixturevalue(folder)
    job = getattr(jobs, name)
    job(spark, tables, warehouse_dir=scratch).collect()
    assert job(spark, tables, warehouse_dir=scratch).collect() == []


def test_second_night_keeps_the_first_ones_rows(spark, scratch, sf0001):
    first = {r.name: r.rows for r in jobs.nightly_run(spark, sf0001, warehouse_dir=scratch).collect()}
    signups = spark.read.parquet(f"{scratch}/raw/signup_events.parquet").count()
    second = {r.name: r.rows for r in jobs.nightly_run(spark, sf0001, warehouse_dir=scratch).collect()}
    assert first["infer_signups"] > 0
    assert second["infer_signups"] == second["advance_orders"] == second["settle_cancellations"] == 0
    assert spark.read.parquet(f"{scratch}/raw/signup_events.parquet").count() == signups


def _landed(spark, source, target, change):
    """Copy the raw tables, with ``change`` made to the signups."""
    for table in RAW_TABLES:
        rows = read_raw(spark, source, table)
        (change(rows) if table == "signup_events" else rows).write.mode("overwrite").parquet(f"{target}/{table}.parquet")


def _inferred(spark, warehouse):
    signups = read_raw(spark, Warehouse(warehouse).raw_dir(), "signup_events")
    return {r.user_id: r.signup_id for r in signups.where(F.col("signup_id") >= nightly.APPENDED_IDS).collect()}, signups.count()


def test_appended_rows_keep_their_ids(spark, sf0001, scratch, monkeypatch):
    """A corrected and a late landed signup, and a run that breaks off, change no other inferred signup."""
    warehouse, landing = f"{scratch}/warehouse", f"{scratch}/landing"
    logins, signups = read_raw(spark, sf0001, "login_events"), read_raw(spark, sf0001, "signup_events")
    once = signups.groupBy("user_id").count().where("count = 1")
    late = signups.join(logins, "user_id", "left_semi").join(once, "user_id", "left_semi").agg(F.max("user_id")).first()[0]
    _landed(spark, sf0001, landing, lambda s: s.where(F.col("user_id") != late))
    jobs.nightly_run(spark, landing, warehouse_dir=warehouse)
    inferred, rows = _inferred(spark, warehouse)
    assert late in inferred and len(inferred) > 1
    corrected = F.when(F.col("signup_id") == 1, "new@example.org").otherwise(F.col("email"))
    _landed(spark, sf0001, f"{scratch}/second", lambda s: s.withColumn("email", corrected))

    def break_off(*_):
        raise OSError("made-up failure")

    monkeypatch.setattr(nightly, "append_table", break_off)
    with pytest.raises(OSError):
        jobs.nightly_run(spark, f"{scratch}/second", warehouse_dir=warehouse)
    monkeypatch.undo()
    jobs.nightly_run(spark, f"{scratch}/second", warehouse_dir=warehouse)
    del inferred[late]
    assert _inferred(spark, warehouse) == (inferred, rows)
