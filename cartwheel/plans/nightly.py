"""The whole nightly schedule, in dependency order.

1. Ingest the landed raw files into the warehouse's typed raw tables.
2. Infer signups for users who log in without one.
3. Select the successful logins the clickstream load must cover.
4. Advance order statuses at ``as_of``.
5. Append the refunds owed for cancelled orders that the refund log lacks.
6. Backfill the product snapshot from ``backfill_start`` to ``run_date``.
7. Refresh staging views and marts from the warehouse's raw tables.

Each step reads what the previous ones wrote, so the steps run one after
another; within a step all work is distributed. Rows that steps 2, 4 and 5 append keep
their ids through all later nights. Returns one row per step with
the number of rows it produced.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators.users import sessions_to_load
from cartwheel.plans.layout import Warehouse
from cartwheel.plans.refresh import warehouse_refresh
from cartwheel.plans.signups import infer_signups
from cartwheel.plans.snapshot import backfill_snapshot
from cartwheel.plans.status_job import advance_status_log, settle_cancellations
from cartwheel.schemas import RAW_TABLES, key_column
from cartwheel.sources.ingest import raw_ingest
from cartwheel.sources.raw import read_raw
from cartwheel.sources.store import append_table, publish_version, read_table, read_version, table_exists

#: Raw tables to which the nightly steps add rows of their own.
APPENDED = ("signup_events", "order_status_events", "refund_return_events")
#: Rows that the steps add have ids from here on, which landed rows never reach.
APPENDED_IDS = 10**15


def _keep_appended(spark: SparkSession, warehouse: Warehouse, table: str) -> None:
    """Store the rows that earlier nights appended to a raw table apart, before landed files replace it.

    They are known by their ids. Those stored by the last run are kept as well: it may
    have broken off after the table was replaced.
    """
    path, kept, schema = warehouse.raw(table), warehouse.appended(table), RAW_TABLES[table]
    key = key_column(table)
    rows = spark.createDataFrame([], schema)
    if table_exists(spark, path):
        rows = read_table(spark, path, schema).where(F.col(key) >= APPENDED_IDS)
    if table_exists(spark, kept):
        rows = rows.unionByName(read_version(spark, kept, schema)).dropDuplicates([key])
    publish_version(spark, rows, kept)


def nightly_run(
    spark: SparkSession,
    landing_dir: str,
    warehouse: Warehouse,
    as_of: dt.datetime,
    run_date: dt.date | None = None,
    backfill_start: dt.date = dt.date(2025, 9, 29),
    lead_minutes: int = 30,
) -> DataFrame:
    """Run the nightly schedule and return (step, rows) per step."""
    run_date = run_date or as_of.date()
    raw_dir = warehouse.raw_dir()
    steps: list[tuple[str, int]] = []

    def record(name: str, produced: DataFrame, column: str | None = None) -> None:
        # Each count is taken as soon as its step has finished, before a later
        # step rewrites the tables it was read from.
        value = produced.agg(F.sum(column) if column else F.count(F.lit(1))).first()[0]
        steps.append((name, int(value or 0)))

    for table in APPENDED:
        _keep_appended(spark, warehouse, table)
    record("raw_ingest", raw_ingest(spark, landing_dir, warehouse), "rows_loaded")
    for table in APPENDED:
        schema = RAW_TABLES[table]
        rows = read_version(spark, warehouse.appended(table), schema)
        if table == "signup_events":
            # A signup that has landed since takes the place of the inferred one.
            rows = rows.join(read_raw(spark, raw_dir, table).select("user_id").distinct(), "user_id", "left_anti").checkpoint()
        append_table(rows, warehouse.raw(table), schema)
    record(
        "infer_signups",
        infer_signups(
            spark,
            read_raw(spark, raw_dir, "login_events"),
            warehouse.raw("signup_events"),
            lead_minutes,
            first_id=APPENDED_IDS,
        ),
    )
    record(
        "sessions_to_load",
        sessions_to_load(read_raw(spark, raw_dir, "login_events"), read_raw(spark, raw_dir, "session_events"), run_date),
    )
    record(
        "advance_orders",
        advance_status_log(
            spark,
            read_raw(spark, raw_dir, "shop_orders"),
            warehouse.raw("order_status_events"),
            as_of,
            first_id=APPENDED_IDS,
        ),
    )
    record(
        "settle_cancellations",
        settle_cancellations(
            spark,
            read_raw(spark, raw_dir, "shop_orders"),
            warehouse.raw("order_status_events"),
            warehouse.raw("refund_return_events"),
            first_id=APPENDED_IDS,
        ),
    )
    record(
        "dim_product_backfill",
        backfill_snapshot(
            spark,
            read_raw(spark, raw_dir, "products"),
            read_raw(spark, raw_dir, "order_items"),
            read_raw(spark, raw_dir, "shop_orders"),
            warehouse.mart("dim_product"),
            backfill_start,
            run_date,
        ),
    )
    record("warehouse_refresh", warehouse_refresh(spark, raw_dir, warehouse, as_of, run_date), "rows")

    return spark.createDataFrame(
        [(order, name, rows) for order, (name, rows) in enumerate(steps, start=1)],
        "step int, name string, rows long",
    )
