"""Order status log operators: current status, open orders, transitions, ageing,
clock-driven steps, tracking, refunds and amount checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions.money import line_amount
from cartwheel.functions.timefn import as_timestamp, hours_between, whole_days_between
from cartwheel.operators.ordered import PART, deal_in_order
from cartwheel.operators.lifecycle import (
    FINAL_AFTER_DAYS,
    TERMINAL_STATUSES,
    lifecycle_rules,
    min_wait_days,
)


def _newest_first(key: str = "order_id"):
    return Window.partitionBy(key).orderBy(
        F.col("timestamp").desc_nulls_last(), F.col("status_event_id").desc()
    )


def latest_status(status: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Each order's newest status event at ``as_of`` (ties: highest event id).

    With a cutoff, NULL times never qualify. Without one, a NULL time is used
    only when the order has no other event. ``row_number() == 1`` lets Spark
    trim each order to its top row before the shuffle, so an order with many
    events costs one row per map task.
    """
    events = status
    if as_of is not None:
        events = events.where(F.col("timestamp") <= as_timestamp(as_of))
    return (
        events.select("order_id", "status", "timestamp", "status_event_id")
        .withColumn("_rank", F.row_number().over(_newest_first()))
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )


def terminal_orders(status: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Order ids with a ``final`` or ``refunded`` event (at or before ``as_of`` if given)."""
    events = status.where(F.col("status").isin(*TERMINAL_STATUSES))
    if as_of is not None:
        events = events.where(F.col("timestamp") <= as_timestamp(as_of))
    return events.select("order_id").distinct()


def open_orders(
    orders: DataFrame, status: DataFrame, as_of: dt.datetime, point_in_time: bool = False
) -> DataFrame:
    """Orders placed by ``as_of`` without a terminal event, with their status at ``as_of``.

    By default a terminal event at any time closes the order, even one dated
    after ``as_of``; ``point_in_time`` considers only events up to ``as_of``.
    Orders without a qualifying event are ``new`` with a NULL status time.
    """
    placed = orders.where(F.col("order_date") <= as_timestamp(as_of)).select("order_id", "order_date")
    unfinished = placed.join(
        terminal_orders(status, as_of if point_in_time else None), "order_id", "left_anti"
    )
    current = latest_status(status, as_of).select(
        "order_id",
        F.col("status").alias("current_status"),
        F.col("timestamp").alias("status_timestamp"),
        F.lit(True).alias("_has_event"),
    )
    return unfinished.join(current, "order_id", "left").select(
        "order_id",
        "order_date",
        F.when(F.col("_has_event"), F.col("current_status")).otherwise(F.lit("new")).alias("current_status"),
        "status_timestamp",
    )


def previous_events(events: DataFrame) -> DataFrame:
    """Add each event's previous status and time within its order (time, then id).

    The lag runs within each range of an order's events; the first event of a
    range takes the last one of the order's range before it. So an order of any
    size, or any number of events at one time, is spread over tasks.
    """
    dealt = deal_in_order(events, ["order_id"], [F.col("timestamp"), F.col("status_event_id")])
    ordered = Window.partitionBy("order_id", PART).orderBy("timestamp", "status_event_id")
    within = dealt.select(
        "*",
        F.lag("status").over(ordered).alias("_prev_status"),
        F.lag("timestamp").over(ordered).alias("_prev_ts"),
        F.lead("timestamp").over(ordered).alias("_next_ts"),
    )
    by_part = Window.partitionBy("order_id").orderBy(PART)
    before = within.where(F.col("_next_ts").isNull()).select(
        "order_id",
        PART,
        F.lag("status").over(by_part).alias("_part_prev_status"),
        F.lag("timestamp").over(by_part).alias("_part_prev_ts"),
    )
    first = F.col("_prev_ts").isNull()
    return within.join(before, ["order_id", PART]).select(
        *events.columns,
        F.when(first, F.col("_part_prev_status")).otherwise(F.col("_prev_status")).alias("_prev_status"),
        F.coalesce("_prev_ts", "_part_prev_ts").alias("_prev_ts"),
    )


def status_transitions(
    status: DataFrame,
    orders: DataFrame,
    rules: DataFrame | None = None,
) -> DataFrame:
    """Each status change with its previous status and hours taken, checked against the rules.

    Events are ordered per order by time, then id. The first event's previous
    status is ``new`` and its hours run from the order time. ``allowed`` says
    whether the step is in the rules; ``in_bounds`` whether its hours lie
    within the step's bounds (NULL when not allowed or hours are unknown).
    The rules table has a handful of rows and is broadcast.
    """
    rules = rules if rules is not None else lifecycle_rules(status.sparkSession)
    events = status.where(F.col("order_id").isNotNull() & F.col("timestamp").isNotNull()).select(
        "status_event_id", "order_id", "status", "timestamp"
    )
    with_prev = previous_events(events)
    placed_at = orders.select("order_id", F.col("order_date").alias("_order_date"))
    steps = with_prev.join(placed_at, "order_id", "left").select(
        "status_event_id",
        "order_id",
        F.when(F.col("_prev_ts").isNull(), F.lit("new")).otherwise(F.col("_prev_status")).alias("previous_status"),
        "status",
        "timestamp",
        hours_between(F.coalesce(F.col("_prev_ts"), F.col("_order_date")), F.col("timestamp")).alias("hours_taken"),
    )
    checked = steps.join(F.broadcast(rules.withColumn("_rule", F.lit(True))), ["previous_status", "status"], "left")
    allowed = F.coalesce(F.col("_rule"), F.lit(False))
    in_bounds = F.when(allowed & F.col("hours_taken").isNotNull(), F.col("hours_taken").between(F.col("min_hours"), F.col("max_hours")))
    return checked.select(
        "status_event_id",
        "order_id",
        "previous_status",
        "status",
        "timestamp",
        "hours_taken",
        allowed.alias("allowed"),
        in_bounds.alias("in_bounds"),
    )


def order_ageing(open_now: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Whole days each open order has spent in its current status, and whether
    the shortest wait for a next step has passed (always for ``new``)."""
    days = whole_days_between(F.col("status_timestamp"), as_timestamp(as_of))
    wait = min_wait_days(F.col("current_status"))
    return open_now.select(
        "order_id",
        "current_status",
        "status_timestamp",
        F.when(F.col("current_status") == "new", F.lit(None).cast("int")).otherwise(days).alias("days_elapsed"),
        wait.cast("int").alias("min_wait_days"),
        F.when(wait.isNull(), F.lit(None).cast("boolean"))
        .when(F.col("current_status") == "new", F.lit(True))
        .otherwise(days >= wait)
        .alias("next_step_due"),
    )


def advance_orders(open_now: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The clock-driven status events due at ``as_of``, at most one per order.

    A ``new`` order is ``placed`` at its order time; a ``delivered`` order whose
    delivery is at least 14 days old becomes ``final`` exactly 14 days after
    delivery. Every other step depends on outside events and is not emitted.
    """
    after = F.make_dt_interval(F.lit(FINAL_AFTER_DAYS))
    cutoff = as_timestamp(as_of)
    due_final = (F.col("current_status") == "delivered") & (F.col("status_timestamp") + after <= cutoff)
    return open_now.where((F.col("current_status") == "new") | due_final).select(
        "order_id",
        F.when(F.col("current_status") == "new", F.lit("placed")).otherwise(F.lit("final")).alias("status"),
        F.when(F.col("current_status") == "new", F.col("order_date"))
        .otherwise(F.col("status_timestamp") + after)
        .alias("timestamp"),
    )


def delivery_tracking(status: DataFrame) -> DataFrame:
    """Each delivered event with the tracking number and carrier of its order's
    earliest shipped event (ties: smallest id; NULL times only as a last resort)."""
    first_shipped = Window.partitionBy("order_id").orderBy(
        F.col("timestamp").asc_nulls_last(), F.col("shipped_event_id").asc()
    )
    shipped = (
        status.where((F.col("status") == "shipped") & F.col("order_id").isNotNull())
        .select("order_id", F.col("status_event_id").alias("shipped_event_id"), "tracking_number", "carrier", "timestamp")
        .withColumn("_rank", F.row_number().over(first_shipped))
        .where(F.col("_rank") == 1)
        .drop("_rank", "timestamp")
    )
    delivered = status.where(F.col("status") == "delivered").select("status_event_id", "order_id")
    return delivered.join(shipped, "order_id", "left").select(
        "status_event_id", "order_id", "shipped_event_id", "tracking_number", "carrier"
    )


def cancellation_refunds(status: DataFrame, orders: DataFrame) -> DataFrame:
    """Refund rows owed for cancelled orders: the full stored order total,
    stamped at the ``refunded`` event that follows a ``cancelled`` one."""
    events = status.where(F.col("order_id").isNotNull() & F.col("timestamp").isNotNull())
    steps = previous_events(events.select("status_event_id", "order_id", "status", "timestamp")).where(
        (F.col("status") == "refunded") & (F.col("_prev_status") == "cancelled")
    )
    totals = orders.select("order_id", F.col("total").alias("refund_amount"))
    return steps.join(totals, "order_id", "left").select(
        "status_event_id",
        "order_id",
        F.lit("refund").alias("event_type"),
        F.col("timestamp").alias("event_date"),
        F.col("refund_amount").cast("decimal(10,2)").alias("refund_amount"),
        F.lit(None).cast("string").alias("returned_items"),
        F.lit("customer_cancelled").alias("reason"),
        F.lit("completed").alias("status"),
    )


def return_refunds(returns: DataFrame, items: DataFrame) -> DataFrame:
    """Refunds for returns, recomputed from the order lines each return names.

    ``returns`` has event_id, order_id, event_date, reason and ``product_ids``
    (an array). The returned lines are every line of the order whose product is
    named, repeats included; each refunds its list price times quantity,
    ignoring discount, tax and shipping. Lines are listed by order_item_id.
    """
    named = returns.select(
        "event_id", "order_id", F.explode(F.array_distinct("product_ids")).alias("product_id")
    ).where(F.col("product_id").isNotNull())
    lines = named.join(
        items.select("order_item_id", "order_id", "product_id", "product_name", "product_category", "quantity", "unit_price"),
        ["order_id", "product_id"],
    ).withColumn("line_refund", line_amount(F.col("unit_price"), F.col("quantity")))
    per_return = lines.groupBy("event_id").agg(
        F.sum("line_refund").cast("decimal(12,2)").alias("refund_amount"),
        F.sort_array(
            F.collect_list(
                F.struct(
                    "order_item_id",
                    "product_id",
                    "product_name",
                    "product_category",
                    "quantity",
                    "unit_price",
                    F.col("line_refund").alias("refund_amount"),
                )
            )
        ).alias("_lines"),
    )
    listed = F.transform(
        "_lines",
        lambda x: F.struct(
            x["product_id"].alias("product_id"),
            x["product_name"].alias("product_name"),
            x["product_category"].alias("product_category"),
            x["quantity"].alias("quantity"),
            x["unit_price"].alias("unit_price"),
            x["refund_amount"].alias("refund_amount"),
        ),
    )
    return returns.select("event_id", "order_id", "event_date", "reason").join(per_return, "event_id").select(
        "event_id",
        "order_id",
        F.lit("return").alias("event_type"),
        "event_date",
        "refund_amount",
        listed.alias("returned_items"),
        "reason",
        F.lit("completed").alias("status"),
    )


def refund_check(status: DataFrame, refunds: DataFrame, orders: DataFrame) -> DataFrame:
    """Per order, refunded status events against refund rows, and cancellation
    refund amounts against the stored order total.

    Both sides are tagged and unioned so one aggregation per order does the
    matching; only the refund rows, a small table, are joined to order totals.
    """
    refunded = status.where((F.col("status") == "refunded") & F.col("order_id").isNotNull()).select(
        "order_id",
        F.lit(1).alias("_event"),
        F.lit(0).alias("_row"),
        F.lit(None).cast("decimal(10,2)").alias("refund_amount"),
        F.lit(None).cast("boolean").alias("_is_refund"),
        F.lit(None).cast("boolean").alias("_same"),
    )
    rows = (
        refunds.where(F.col("order_id").isNotNull())
        .join(orders.select("order_id", "total"), "order_id", "left")
        .select(
            "order_id",
            F.lit(0).alias("_event"),
            F.lit(1).alias("_row"),
            "refund_amount",
            (F.col("event_type") == "refund").alias("_is_refund"),
            (F.col("refund_amount") == F.col("total")).alias("_same"),
        )
    )
    is_refund = F.coalesce(F.col("_is_refund"), F.lit(False))
    per_order = refunded.unionByName(rows).groupBy("order_id").agg(
        F.sum("_event").cast("long").alias("refunded_events"),
        F.sum("_row").cast("long").alias("refund_rows"),
        F.sum("refund_amount").cast("decimal(20,2)").alias("refund_total"),
        F.count_if(is_refund).alias("_refunds"),
        F.count_if(is_refund & (F.col("_same") == F.lit(False))).alias("_differs"),
        F.count_if(is_refund & F.col("_same").isNull()).alias("_unknown"),
    )
    return per_order.select(
        "order_id",
        "refunded_events",
        "refund_rows",
        (F.col("refunded_events") == F.col("refund_rows")).alias("counts_match"),
        "refund_total",
        F.when(F.col("_refunds") == 0, F.lit(None).cast("boolean"))
        .when(F.col("_differs") > 0, F.lit(False))
        .when(F.col("_unknown") > 0, F.lit(None).cast("boolean"))
        .otherwise(F.lit(True))
        .alias("amount_ok"),
    )


def price_orders(items: DataFrame, terms: DataFrame, tax_rate: str = "0.08") -> DataFrame:
    """Price orders from their lines and terms in exact decimals.

    ``terms`` gives each order's discount ``rate`` and ``shipping``. Lines are
    summed per order first (partial aggregation before the join); discount
    and tax are rounded to cents with halves up.
    """
    subtotals = (
        items.where(F.col("unit_price").isNotNull() & F.col("quantity").isNotNull())
        .groupBy("order_id")
        .agg(F.sum(line_amount(F.col("unit_price"), F.col("quantity"))).alias("_subtotal"))
    )
    priced = subtotals.join(terms.select("order_id", "rate", "shipping"), "order_id")
    subtotal = F.col("_subtotal").cast("decimal(12,2)")
    discount = F.round(subtotal * F.col("rate").cast("decimal(3,2)"), 2).cast("decimal(12,2)")
    tax = F.round((subtotal - discount) * F.lit(tax_rate).cast("decimal(3,2)"), 2).cast("decimal(12,2)")
    return priced.select(
        "order_id",
        F.col("rate").cast("decimal(3,2)").alias("rate"),
        subtotal.alias("subtotal"),
        discount.alias("discount_amount"),
        tax.alias("tax"),
        F.col("shipping").cast("decimal(10,2)").alias("shipping"),
        (subtotal - discount + tax + F.col("shipping")).cast("decimal(12,2)").alias("total"),
    )


def order_amount_check(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Every stored order against its lines and its own arithmetic."""
    lines = items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum(line_amount(F.col("unit_price"), F.col("quantity"), 22)).cast("decimal(22,2)").alias("line_subtotal"),
    )
    recomputed = F.col("subtotal") - F.col("discount_amount") + F.col("tax") + F.col("shipping")
    return orders.join(lines, "order_id", "left").select(
        "order_id",
        F.coalesce(F.col("line_count"), F.lit(0)).cast("long").alias("line_count"),
        F.col("subtotal").alias("stored_subtotal"),
        "line_subtotal",
        (F.col("subtotal") == F.col("line_subtotal")).alias("subtotal_ok"),
        (F.col("total") == recomputed).alias("total_ok"),
    )
