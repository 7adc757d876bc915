"""The daily order status job and its catch-up after a stop.

Each run reads the status log, finds the open orders at ``as_of``, emits the
clock-driven events (``placed`` for new orders, ``final`` 14 days after
delivery) and appends them with ids continuing after the log's largest id.
Emitted events are cut from their lineage before the append, so the rows
returned are exactly the rows written, and a rerun at the same ``as_of``
emits nothing because the appended events are then part of the log.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators import orders as order_ops
from cartwheel.operators import reports
from cartwheel.operators.lifecycle import FINAL_AFTER_DAYS
from cartwheel.schemas import ORDER_STATUS_EVENTS, REFUND_RETURN_EVENTS
from cartwheel.sources.ids import append_with_ids, max_key
from cartwheel.sources.store import ensure_table, read_table


def advance_status_log(
    spark: SparkSession, orders: DataFrame, status_log: str, as_of: dt.datetime, first_id: int = 1
) -> DataFrame:
    """Run one daily status step at ``as_of`` and append its events to ``status_log``."""
    ensure_table(spark, status_log, ORDER_STATUS_EVENTS)
    log = read_table(spark, status_log, ORDER_STATUS_EVENTS)
    due = order_ops.advance_orders(order_ops.open_orders(orders, log, as_of), as_of)
    appended = append_with_ids(
        spark,
        due,
        status_log,
        ORDER_STATUS_EVENTS,
        order_by=[F.col("timestamp").asc_nulls_first(), F.col("order_id"), F.col("status")],
        first_id=first_id,
    )
    return appended.select("order_id", "status", "timestamp")


def _first_midnight_day(ts):
    """The day whose midnight is the first midnight at or after ``ts``."""
    day = F.to_date(ts)
    return F.when(ts == day.cast("timestamp_ntz"), day).otherwise(F.date_add(day, 1))


def order_status_catchup(
    spark: SparkSession, orders: DataFrame, status_log: str, end_day: dt.date
) -> DataFrame:
    """Resume the status job after a stop and run it for each midnight up to ``end_day``.

    The start is the day after the log's latest event (else the earliest order
    day). Days run in order and each day's events are appended before the next
    day runs. Because every event already in the log lies before the start,
    an order's status can change during the catch-up only through events the
    catch-up appends, so each open order gets at most one event: ``placed``
    (if it has none) on the first midnight at or after its order time, or
    ``final`` on the first midnight at or after delivery + 14 days, never
    before the start. One scan of the log finds these; the days are then
    appended in order, each continuing the ids of the day before, and days
    that emit nothing need no work. Returns every emitted event with the
    ``run_day`` that emitted it; nothing is emitted when the start is after
    ``end_day``.
    """
    ensure_table(spark, status_log, ORDER_STATUS_EVENTS)
    log = read_table(spark, status_log, ORDER_STATUS_EVENTS)
    start = reports.resume_date(log, orders).first()["resume_date"]
    next_id = max_key(spark, log, "status_event_id")
    emitted = spark.createDataFrame([], "order_id string, status string, timestamp timestamp_ntz, run_day date")
    if start is None or start > end_day:
        return emitted
    last_midnight = dt.datetime.combine(end_day, dt.time())
    candidates = order_ops.open_orders(orders, log, last_midnight).where(
        F.col("current_status").isin("new", "delivered")
    )
    final_at = F.col("status_timestamp") + F.make_dt_interval(F.lit(FINAL_AFTER_DAYS))
    event_time = F.when(F.col("current_status") == "new", F.col("order_date")).otherwise(final_at)
    run_day = F.greatest(F.lit(start), _first_midnight_day(F.col("order_date")), _first_midnight_day(event_time))
    scheduled = (
        candidates.select(
            "order_id",
            F.when(F.col("current_status") == "new", F.lit("placed")).otherwise(F.lit("final")).alias("status"),
            event_time.alias("timestamp"),
            run_day.alias("run_day"),
        )
        .where(F.col("run_day") <= F.lit(end_day))
        .checkpoint(eager=True)
    )
    days = sorted(r["run_day"] for r in scheduled.select("run_day").distinct().collect())
    for day in days:
        step = append_with_ids(
            spark,
            scheduled.where(F.col("run_day") == F.lit(day)).drop("run_day"),
            status_log,
            ORDER_STATUS_EVENTS,
            order_by=[F.col("timestamp").asc_nulls_first(), F.col("order_id"), F.col("status")],
            start=next_id,
        )
        next_id += step.count()
        emitted = emitted.unionByName(step.select("order_id", "status", "timestamp", F.lit(day).alias("run_day")))
    return emitted


def append_refunds(spark: SparkSession, refunds: DataFrame, refund_log: str, first_id: int = 1) -> DataFrame:
    """Append computed refund rows to the refund log and return the stored rows.

    Accepts the rows of ``cancellation_refunds`` or ``return_refunds``; a
    list of returned lines is serialised to JSON text, as the log stores it.
    Ids continue after the log's largest ``event_id``.
    """
    items = refunds.schema["returned_items"].dataType
    as_text = F.col("returned_items") if items.typeName() == "string" else F.to_json("returned_items")
    rows = refunds.select(
        "order_id", "event_type", "event_date", "refund_amount", as_text.alias("returned_items"), "reason", "status"
    )
    return append_with_ids(
        spark,
        rows,
        refund_log,
        REFUND_RETURN_EVENTS,
        order_by=[F.col("event_date").asc_nulls_first(), F.col("order_id"), F.col("event_type")],
        first_id=first_id,
    )


def settle_cancellations(
    spark: SparkSession, orders: DataFrame, status_log: str, refund_log: str, first_id: int = 1
) -> DataFrame:
    """Append the refunds owed for cancelled orders that the refund log lacks.

    An owed refund is a ``refunded`` event that follows ``cancelled``; orders
    that already have a ``refund`` row are skipped, so a rerun appends nothing.
    """
    ensure_table(spark, refund_log, REFUND_RETURN_EVENTS)
    paid = (
        read_table(spark, refund_log, REFUND_RETURN_EVENTS)
        .where(F.col("event_type") == "refund")
        .select("order_id")
        .distinct()
    )
    owed = order_ops.cancellation_refunds(read_table(spark, status_log, ORDER_STATUS_EVENTS), orders).join(
        paid, "order_id", "left_anti"
    )
    return append_refunds(spark, owed, refund_log, first_id)
