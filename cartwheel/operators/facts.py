"""Fact tables and analyses over the shop's raw tables: orders, visits, products, cohorts, baskets.

Every table is reduced to one row per key before it is joined, so a join moves
one row per order, session or product however many events stand behind it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

from cartwheel.functions.payloads import parse_payload, with_payload
from cartwheel.functions.timefn import as_timestamp
from cartwheel.operators.ordered import PART, deal_in_order
from cartwheel.schemas import LOGIN_PAYLOAD, SESSION_PAYLOAD

RETURNED_ITEMS = ArrayType(StructType().add("product_id", StringType()).add("quantity", IntegerType()))


def _or_zero(name: str, dtype: str = "long") -> Column:
    return F.coalesce(F.col(name), F.lit(0)).cast(dtype).alias(name)


def order_numbers(orders: DataFrame) -> DataFrame:
    """``orders`` with ``order_number``: its place among the user's orders, from 1; NULL without a user.

    Numbers are given within ranges of a user's orders and shifted by the sizes
    of the ranges before, so no user's orders have to fit into one task.
    """
    order = [F.col("order_date").asc_nulls_last(), F.col("order_id")]
    dealt = deal_in_order(orders, ["user_id"], order).withColumn(
        "_place", F.row_number().over(Window.partitionBy("user_id", PART).orderBy(*order))
    )
    before = Window.partitionBy("user_id").orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        dealt.groupBy("user_id", PART)
        .agg(F.count("*").alias("_size"))
        .select("user_id", PART, F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_earlier"))
    )
    return dealt.join(offsets, ["user_id", PART], "left").select(
        *orders.columns, (F.col("_earlier") + F.col("_place")).alias("order_number")
    )


def order_facts(
    orders: DataFrame, items: DataFrame, status: DataFrame, refunds: DataFrame, as_of: dt.datetime
) -> DataFrame:
    """One row per order: its lines, its status and delivery times at ``as_of``, and its refunds.

    The current status is that of the latest event (ties: highest event id), or
    ``new`` without one. Refunds of every kind count. Amounts and quantities that
    are NULL add nothing.
    """
    cutoff = as_timestamp(as_of)
    lines = items.groupBy("order_id").agg(F.count("*").alias("line_count"), F.sum("quantity").alias("unit_count"))
    steps = (
        status.where(F.col("timestamp") <= cutoff)
        .groupBy("order_id")
        .agg(
            F.max(F.struct("timestamp", "status_event_id", "status")).alias("_latest"),
            F.min(F.when(F.col("status") == "shipped", F.col("timestamp"))).alias("shipped_at"),
            F.min(F.when(F.col("status") == "delivered", F.col("timestamp"))).alias("delivered_at"),
        )
    )
    returned = (
        refunds.where(F.col("event_date") <= cutoff).groupBy("order_id").agg(F.sum("refund_amount").alias("refunded"))
    )
    refunded = F.coalesce("refunded", F.lit(0)).cast("decimal(20,2)")
    return (
        order_numbers(orders.select("order_id", "user_id", "order_date", "total"))
        .join(lines, "order_id", "left")
        .join(steps, "order_id", "left")
        .join(returned, "order_id", "left")
        .select(
            "order_id",
            "user_id",
            "order_date",
            F.col("order_number").cast("long").alias("order_number"),
            _or_zero("line_count"),
            _or_zero("unit_count"),
            F.when(F.col("_latest").isNull(), "new").otherwise(F.col("_latest.status")).alias("current_status"),
            "shipped_at",
            "delivered_at",
            "total",
            refunded.alias("refunded"),
            (F.col("total") - refunded).cast("decimal(21,2)").alias("net_total"),
        )
    )


def _earliest(key: str, *values: str | Column) -> Column:
    """The row with the earliest time (NULLs last, ties: lowest ``key``), as a struct that ``min`` can compare."""
    return F.struct(F.col("timestamp").isNull().alias("_undated"), "timestamp", key, *values)


def session_facts(logins: DataFrame, session_events: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per session with a successful login or an event: who, on what device, what they did and spent.

    Reviews arrive days after a purchase under its session id, so they don't
    extend the visit. A session without a login takes its user from its first event.
    """
    successful = logins.where((F.col("status") == "success") & F.col("session_id").isNotNull())
    signed_in = (
        with_payload(successful, LOGIN_PAYLOAD, ["device_type", "country"])
        .select("session_id", "timestamp", "event_id", "user_id", "payload.device_type", "payload.country")
        .groupBy("session_id")
        .agg(F.min(_earliest("event_id", "user_id", "device_type", "country")).alias("_login"))
    )
    # Only views name a product that counts here; other payloads are not parsed.
    is_view = F.col("event_type") == "product_view"
    in_visit = F.when(~F.col("event_type").eqNullSafe(F.lit("review_submit")), F.col("timestamp"))
    # Grouping by product first makes the distinct count of products a plain count.
    per_product = (
        with_payload(
            session_events.where(F.col("session_id").isNotNull()).withColumn("_view", F.when(is_view, F.col("parameters"))),
            SESSION_PAYLOAD,
            ["product_id"],
            "_view",
        )
        .select("session_id", "timestamp", "event_id", "user_id", "event_type", F.col("payload.product_id").alias("_viewed"))
        .groupBy("session_id", "_viewed")
        .agg(
            F.count("*").alias("_events"),
            F.min(_earliest("event_id", "user_id")).alias("_first"),
            F.min(in_visit).alias("_start"),
            F.max(in_visit).alias("_end"),
            F.count_if(F.col("event_type") == "search").alias("_searches"),
        )
    )
    visits = per_product.groupBy("session_id").agg(
        F.min("_first").alias("_first"),
        F.sum("_events").alias("event_count"),
        F.min("_start").alias("visit_start"),
        F.max("_end").alias("visit_end"),
        F.sum("_searches").alias("searches"),
        F.count("_viewed").alias("products_viewed"),
    )
    earned = orders.groupBy("session_id").agg(F.count("*").alias("order_count"), F.sum("total").alias("revenue"))
    has_login = F.col("_login").isNotNull()
    return (
        signed_in.join(visits, "session_id", "full")
        .join(earned, "session_id", "left")
        .select(
            "session_id",
            F.when(has_login, F.col("_login.user_id")).otherwise(F.col("_first.user_id")).alias("user_id"),
            F.col("_login.timestamp").alias("login_time"),
            F.col("_login.device_type").alias("device_type"),
            F.col("_login.country").alias("country"),
            _or_zero("event_count"),
            "visit_start",
            "visit_end",
            _or_zero("searches"),
            _or_zero("products_viewed"),
            _or_zero("order_count"),
            _or_zero("revenue", "decimal(20,2)"),
        )
    )


def product_performance(
    products: DataFrame, session_events: DataFrame, items: DataFrame, refunds: DataFrame
) -> DataFrame:
    """Per product of the catalog or of any order line: visits, carts, orders, sales, returns and rating."""
    known = (
        products.select("product_id", "product_name")
        .unionByName(items.select("product_id", F.lit(None).cast("string").alias("product_name")))
        .where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.max("product_name").alias("product_name"))
    )
    shown = session_events.where(F.col("event_type").isin("product_view", "add_to_cart", "review_submit"))
    # One row per product and session first: distinct sessions become plain sums.
    per_session = (
        with_payload(shown, SESSION_PAYLOAD, ["product_id", "rating"])
        .select("session_id", "event_type", "payload.product_id", F.col("payload.rating").alias("_stars"))
        .withColumn("_rating", F.when(F.col("event_type") == "review_submit", F.col("_stars")))
        .groupBy("product_id", "session_id")
        .agg(
            F.max((F.col("event_type") == "product_view").cast("int")).alias("_viewed"),
            F.max((F.col("event_type") == "add_to_cart").cast("int")).alias("_carted"),
            F.count("_rating").alias("_reviews"),
            F.sum("_rating").alias("_ratings"),
        )
    )
    named = F.col("session_id").isNotNull()
    interest = per_session.groupBy("product_id").agg(
        F.sum(F.when(named, F.col("_viewed"))).alias("view_sessions"),
        F.sum(F.when(named, F.col("_carted"))).alias("cart_sessions"),
        F.sum("_reviews").alias("review_count"),
        F.sum("_ratings").alias("_ratings"),
    )
    sold = (
        items.groupBy("product_id", "order_id")
        .agg(F.sum("quantity").alias("_units"), F.sum(F.col("unit_price") * F.col("quantity")).alias("_sales"))
        .groupBy("product_id")
        .agg(
            F.count("order_id").alias("order_count"),
            F.sum("_units").alias("units"),
            F.sum("_sales").alias("sales"),
        )
    )
    returned = (
        refunds.where(F.col("event_type") == "return")
        .select(F.explode_outer(parse_payload(F.col("returned_items"), RETURNED_ITEMS)).alias("_line"))
        .groupBy(F.col("_line.product_id").alias("product_id"))
        .agg(F.sum("_line.quantity").alias("returned_units"))
    )
    return (
        known.join(interest, "product_id", "left")
        .join(sold, "product_id", "left")
        .join(returned, "product_id", "left")
        .select(
            "product_id",
            "product_name",
            _or_zero("view_sessions"),
            _or_zero("cart_sessions"),
            _or_zero("order_count"),
            _or_zero("units"),
            _or_zero("sales", "decimal(22,2)"),
            _or_zero("returned_units"),
            _or_zero("review_count"),
            F.when(F.col("review_count") > 0, F.col("_ratings") / F.col("review_count")).cast("double").alias("avg_rating"),
        )
    )


def _week(time: Column) -> Column:
    """The Monday of a time's week."""
    day = F.to_date(time)
    return F.date_sub(day, F.weekday(day))


def signup_retention(signups: DataFrame, logins: DataFrame) -> DataFrame:
    """Weekly signup cohorts and the share of each that logs in during every later week.

    A user belongs to the week of the first signup. Weeks run from the cohort's own
    to that of the latest login, weeks without logins included.
    """
    members = (
        signups.where(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull())
        .groupBy("user_id")
        .agg(_week(F.min("timestamp")).alias("signup_week"))
    )
    last_week = logins.agg(_week(F.max("timestamp")).alias("week")).scalar()
    weeks = (F.datediff(last_week, F.col("signup_week")) / 7).cast("int")
    grid = (
        members.groupBy("signup_week")
        .agg(F.count("*").alias("cohort_users"))
        .withColumn("_weeks", weeks)
        .where(F.col("_weeks") >= 0)
        .select("signup_week", "cohort_users", F.explode(F.sequence(F.lit(0), F.col("_weeks"))).alias("week_number"))
    )
    active = (
        logins.select("user_id", _week(F.col("timestamp")).alias("_week"))
        .distinct()
        .join(members, "user_id")
        .groupBy("signup_week", (F.datediff("_week", "signup_week") / 7).cast("int").alias("week_number"))
        .agg(F.count("*").alias("active_users"))
    )
    return grid.join(active, ["signup_week", "week_number"], "left").select(
        "signup_week",
        "week_number",
        "cohort_users",
        _or_zero("active_users"),
        (F.coalesce("active_users", F.lit(0)) / F.col("cohort_users")).cast("double").alias("retention"),
    )


def product_price_history(snapshot: DataFrame) -> DataFrame:
    """Unbroken runs of days on which the daily product ``snapshot`` holds a product at one price.

    Days of a run keep their distance from their rank. A window holds at most one
    row per day for a product and price.
    """
    prices = ["product_id", "product_price"]
    days = snapshot.select(*prices, "date_key").distinct()
    rank = F.row_number().over(Window.partitionBy(*prices).orderBy("date_key"))
    return (
        days.withColumn("_run", F.date_sub("date_key", rank))
        .groupBy(*prices, "_run")
        .agg(F.min("date_key").alias("valid_from"), F.max("date_key").alias("valid_to"))
        .drop("_run")
    )


def bought_together(items: DataFrame) -> DataFrame:
    """Every pair of products found in one order, with its count and its lift over chance.

    Pairs are counted in the map tasks before they are shuffled, so a pair costs at
    most one row per task, however often it is bought.
    """
    baskets = (
        items.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull())
        .select("order_id", "product_id")
        .distinct()
    )
    left = baskets.withColumnRenamed("product_id", "product_a")
    right = baskets.withColumnRenamed("product_id", "product_b")
    pairs = (
        left.join(right, "order_id")
        .where(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count("*").alias("orders_together"))
    )
    each = baskets.groupBy("product_id").agg(F.count("*").alias("_orders"))
    total = baskets.select(F.countDistinct("order_id").alias("n")).scalar()
    share = F.col("orders_together").cast("double") * total / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return (
        pairs.join(each.toDF("product_a", "orders_a"), "product_a")
        .join(each.toDF("product_b", "orders_b"), "product_b")
        .select("product_a", "product_b", "orders_together", "orders_a", "orders_b", share.alias("lift"))
    )
