"""Summaries and distributions over the raw tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.timefn import as_timestamp

ORDER_STATUSES = [
    "placed",
    "processing",
    "shipped",
    "delivered",
    "cancelled",
    "returned",
    "refunded",
    "final",
]


def _on_day(ts: str, day: dt.date):
    lo, hi = as_timestamp(day), as_timestamp(day + dt.timedelta(days=1))
    return (F.col(ts) >= lo) & (F.col(ts) < hi)


def login_summary(logins: DataFrame) -> DataFrame:
    """Attempts, exact distinct users and first and last login date, in one row."""
    return logins.agg(
        F.count(F.lit(1)).alias("total_events"),
        F.count_distinct("user_id").alias("unique_users"),
        F.min(F.to_date("timestamp")).alias("first_date"),
        F.max(F.to_date("timestamp")).alias("last_date"),
    )


def daily_login_summary(logins: DataFrame, day: dt.date) -> DataFrame:
    """Attempts and exact distinct users on one day; a day without attempts gives 0 and 0."""
    return logins.where(_on_day("timestamp", day)).agg(
        F.lit(day).alias("day"),
        F.count(F.lit(1)).alias("daily_events"),
        F.count_distinct("user_id").alias("daily_unique_users"),
    )


def approx_daily_active_users(logins: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per-day attempts and an HLL estimate of distinct users.

    The HLL sketch keeps exact coupons while a day has few users, so small days
    are counted exactly; at ``lg_k`` 14 the relative standard error on large
    days is about 0.8%. Sketches skip empty text, so ids are prefixed. Sketches are mergeable, so partial aggregation shrinks
    each day to one sketch per map task, whatever the day's size.
    """
    return (
        logins.select(F.to_date("timestamp").alias("event_date"), "user_id")
        .where(F.col("event_date").isNotNull())
        .groupBy("event_date")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("u"), "user_id"), lg_k)).alias("approx_users"),
        )
    )


def approx_login_summary(logins: DataFrame, lg_k: int = 16) -> DataFrame:
    """Whole-table summary with an HLL estimate of distinct users (about 0.4% error)."""
    return logins.agg(
        F.count(F.lit(1)).alias("total_events"),
        F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("u"), "user_id"), lg_k)).alias("approx_users"),
        F.min(F.to_date("timestamp")).alias("first_date"),
        F.max(F.to_date("timestamp")).alias("last_date"),
    )


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of each table, one row per table."""
    parts = [df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count")) for name, df in tables.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def value_distribution(df: DataFrame, column: str) -> DataFrame:
    """Rows per distinct value of ``column`` (NULL is one value), largest first."""
    return (
        df.groupBy(column)
        .agg(F.count(F.lit(1)).alias("event_count"))
        .orderBy(F.col("event_count").desc(), F.col(column).asc_nulls_last())
    )


def event_type_distribution(session_events: DataFrame) -> DataFrame:
    """Clickstream events per event type, largest first."""
    return value_distribution(session_events, "event_type")


def status_distribution(status: DataFrame) -> DataFrame:
    """Status events (not orders) per status, largest first."""
    return value_distribution(status, "status")


def refund_type_counts(refunds: DataFrame) -> DataFrame:
    """Refund and return rows per event type."""
    return refunds.groupBy("event_type").agg(F.count(F.lit(1)).alias("event_count"))


def status_change_counts(status: DataFrame, day: dt.date) -> DataFrame:
    """Changes of each of the eight statuses on ``day``, zeros included, plus a total.

    One global aggregation computes all eight counts; the nine output rows
    are then unfolded from that single row.
    """
    counts = status.where(_on_day("timestamp", day)).agg(
        *[F.count_if(F.col("status") == F.lit(s)).alias(s) for s in ORDER_STATUSES]
    )
    total = sum((F.col(s) for s in ORDER_STATUSES[1:]), F.col(ORDER_STATUSES[0]))
    rows = [F.struct(F.lit(s).alias("status"), F.col(s).alias("changes")) for s in ORDER_STATUSES]
    rows.append(F.struct(F.lit("total").alias("status"), total.alias("changes")))
    return counts.select(F.inline(F.array(*rows)))


def resume_date(status: DataFrame, orders: DataFrame) -> DataFrame:
    """Day a stopped status job resumes: the day after the latest status event,
    else the day of the earliest order; NULL if both are missing.

    Both extremes come from one aggregation over a union of the two time
    columns, so no join is needed to combine them.
    """
    times = status.select(F.col("timestamp").alias("status_ts"), F.lit(None).cast("timestamp_ntz").alias("order_ts")).unionByName(
        orders.select(F.lit(None).cast("timestamp_ntz").alias("status_ts"), F.col("order_date").alias("order_ts"))
    )
    return times.agg(
        F.coalesce(
            F.date_add(F.to_date(F.max("status_ts")), 1), F.to_date(F.min("order_ts"))
        ).alias("resume_date")
    )


def product_preview(products: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` catalog rows with the smallest product ids (a top-k, not a full sort)."""
    return products.orderBy(F.col("product_id").asc_nulls_last()).limit(n)


def daily_revenue(orders: DataFrame, refunds: DataFrame) -> DataFrame:
    """Per day: orders and their amounts by order day, refunds by refund day, and net revenue.

    Orders and refund rows are tagged and unioned so one aggregation by day
    does the work; rows without a date are left out and NULL amounts are
    ignored by the sums.
    """
    zero = F.lit(None).cast("decimal(10,2)")
    placed = orders.select(
        F.to_date("order_date").alias("day"),
        F.lit(1).alias("_order"),
        "subtotal",
        "discount_amount",
        "tax",
        "shipping",
        "total",
        zero.alias("refund_amount"),
    )
    refunded = refunds.select(
        F.to_date("event_date").alias("day"),
        F.lit(0).alias("_order"),
        zero.alias("subtotal"),
        zero.alias("discount_amount"),
        zero.alias("tax"),
        zero.alias("shipping"),
        zero.alias("total"),
        "refund_amount",
    )
    money = "decimal(20,2)"
    per_day = placed.unionByName(refunded).where(F.col("day").isNotNull()).groupBy("day").agg(
        F.sum("_order").cast("long").alias("orders"),
        F.coalesce(F.sum("subtotal"), F.lit(0)).cast(money).alias("gross"),
        F.coalesce(F.sum("discount_amount"), F.lit(0)).cast(money).alias("discounts"),
        F.coalesce(F.sum("tax"), F.lit(0)).cast(money).alias("tax"),
        F.coalesce(F.sum("shipping"), F.lit(0)).cast(money).alias("shipping"),
        F.coalesce(F.sum("total"), F.lit(0)).cast(money).alias("revenue"),
        F.coalesce(F.sum("refund_amount"), F.lit(0)).cast(money).alias("refunds"),
    )
    return per_day.withColumn("net_revenue", (F.col("revenue") - F.col("refunds")).cast(money))


FUNNEL_STEPS = ["product_view", "add_to_cart", "checkout_start", "purchase"]


def session_funnel(session_events: DataFrame) -> DataFrame:
    """Per day a session started: sessions, and how many reached each funnel step.

    Events are first reduced to one row per session (start time and a flag
    per step, partial aggregation before the shuffle), then counted per day.
    """
    flags = [F.max((F.col("event_type") == step).cast("int")).alias(step) for step in FUNNEL_STEPS]
    per_session = (
        session_events.where(F.col("session_id").isNotNull())
        .groupBy("session_id")
        .agg(F.min("timestamp").alias("_start"), *flags)
        .where(F.col("_start").isNotNull())
    )
    return per_session.groupBy(F.to_date("_start").alias("day")).agg(
        F.count(F.lit(1)).alias("sessions"),
        *[F.sum(step).cast("long").alias(f"{step}_sessions") for step in FUNNEL_STEPS],
    )
