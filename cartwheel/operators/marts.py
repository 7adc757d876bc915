"""Marts: the user, date and daily product dimensions and their building blocks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions.timefn import (
    as_timestamp,
    date_key,
    day_of_week_sunday_zero,
    padded_day_name,
    padded_month_name,
)

def _as_date(value: dt.date | str) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, str):
        return dt.date.fromisoformat(value[:10])
    return value


def user_login_days(logins: DataFrame) -> DataFrame:
    """Attempts with a time per user and day; failed and repeated ones count too."""
    return (
        logins.select("user_id", F.to_date("timestamp").alias("event_date"), "timestamp")
        .groupBy("user_id", "event_date")
        .agg(F.count("timestamp").alias("attempts"))
    )


def user_login_stats(logins: DataFrame) -> DataFrame:
    """Per user: first and last login date, attempts with a time, distinct login days.

    Rows are first reduced
    to one per (user, day) with map-side partial aggregation, so a user holding
    a large share of all attempts costs one row per day after the first pass;
    the distinct day count is then a plain count over those rows.
    """
    return login_stats(user_login_days(logins))


def login_stats(login_days: DataFrame) -> DataFrame:
    """Per-user login figures from one row per user and day."""
    return login_days.groupBy("user_id").agg(
        F.min("event_date").alias("first_login_date"),
        F.max("event_date").alias("last_login_date"),
        F.sum("attempts").cast("long").alias("total_logins"),
        F.count("event_date").alias("login_days"),
    )


def user_purchase_stats(orders: DataFrame) -> DataFrame:
    """Per user: first and last order date and number of orders (cancelled ones too)."""
    return orders.groupBy("user_id").agg(
        F.min(F.to_date("order_date")).alias("first_purchase_date"),
        F.max(F.to_date("order_date")).alias("last_purchase_date"),
        F.count(F.lit(1)).alias("total_orders"),
    )


def dim_user(signups: DataFrame, logins: DataFrame, orders: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """One row per signup row with login and purchase recency at ``as_of``.

    Both activity tables are aggregated to one row per user before joining, so
    the joins are one-to-one per user and the signup side is never multiplied.
    Login figures stay NULL for users without logins; ``has_purchased`` is
    never NULL. Purchase lag is measured from the first login, not the signup.
    """
    return user_dimension(
        signup_rows(signups),
        user_login_stats(logins.where(F.col("user_id").isNotNull())),
        user_purchase_stats(orders.where(F.col("user_id").isNotNull())),
        as_of,
    )


def signup_rows(signups: DataFrame) -> DataFrame:
    """What the user dimension takes from each signup."""
    return signups.select(
        "user_id", F.to_date("timestamp").alias("signup_date"), "signup_method", "country", "state", "city"
    )


def user_dimension(
    signups: DataFrame, logins_by_user: DataFrame, purchases_by_user: DataFrame, as_of: dt.datetime | str
) -> DataFrame:
    """Join signups with the login and purchase figures of their users."""
    today = F.to_date(as_timestamp(as_of))
    purchases = purchases_by_user.drop("total_orders").withColumn("_purchased", F.lit(True))
    joined = signups.join(logins_by_user, "user_id", "left").join(purchases, "user_id", "left")
    return joined.select(
        "user_id",
        "signup_date",
        "first_login_date",
        F.datediff("first_login_date", "signup_date").alias("days_to_first_login"),
        "last_login_date",
        F.datediff(today, "last_login_date").alias("days_since_last_login"),
        "total_logins",
        "login_days",
        "signup_method",
        "country",
        "state",
        "city",
        F.coalesce(F.col("_purchased"), F.lit(False)).alias("has_purchased"),
        "first_purchase_date",
        F.datediff("first_purchase_date", "first_login_date").alias("days_to_first_purchase"),
        "last_purchase_date",
        F.datediff(today, "last_purchase_date").alias("days_since_last_purchase"),
    )


def dim_date(spark: SparkSession, start: dt.date | str = "2025-01-01", end: dt.date | str = "2030-12-31") -> DataFrame:
    """Calendar from ``start`` up to but excluding ``end``.

    Days are generated from a distributed ``range``, not one exploded array.
    ``day_of_week`` counts from Sunday = 0, ``week_of_year`` is the ISO week
    while ``year`` is the calendar year, and day and month names are padded
    to nine characters. An empty or reversed range gives no rows.
    """
    first, stop = _as_date(start), _as_date(end)
    days = max((stop - first).days, 0)
    d = F.date_add(F.lit(first), F.col("id").cast("int"))
    return (
        spark.range(0, days)
        .select(d.alias("date"))
        .select(
            date_key(F.col("date")).alias("date_key"),
            "date",
            F.year("date").alias("year"),
            F.quarter("date").alias("quarter"),
            F.month("date").alias("month"),
            F.dayofmonth("date").alias("day_of_month"),
            day_of_week_sunday_zero(F.col("date")).alias("day_of_week"),
            F.dayofyear("date").alias("day_of_year"),
            F.weekofyear("date").alias("week_of_year"),
            padded_day_name(F.col("date")).alias("day_name"),
            padded_month_name(F.col("date")).alias("month_name"),
            F.dayofweek("date").isin(1, 7).alias("is_weekend"),
        )
    )


def _orders_between(orders: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Orders dated ``first`` to ``last`` inclusive, filtered on the raw time so
    the range reaches the Parquet scan as pushed predicates."""
    lo = as_timestamp(first)
    hi = as_timestamp(last + dt.timedelta(days=1))
    return orders.where((F.col("order_date") >= lo) & (F.col("order_date") < hi))


def day_prices(items: DataFrame, orders: DataFrame, first: dt.date | str, last: dt.date | str) -> DataFrame:
    """Distinct (product_id, date_key, unit_price) of lines whose order is dated in range.

    Lines of unknown orders do not count; NULL product ids and prices are
    values of their own. The semi join keeps lines whole when an order id
    repeats.
    """
    first, last = _as_date(first), _as_date(last)
    dated = _orders_between(orders, first, last).select(
        "order_id", F.to_date("order_date").alias("date_key")
    ).distinct()
    return (
        items.select("order_id", "product_id", "unit_price")
        .join(dated, "order_id", "inner")
        .select("product_id", "date_key", "unit_price")
        .distinct()
    )


def observed_prices(items: DataFrame, orders: DataFrame, run_date: dt.date | str) -> DataFrame:
    """Distinct (product_id, unit_price) pairs sold on ``run_date``."""
    run_date = _as_date(run_date)
    return day_prices(items, orders, run_date, run_date).select("product_id", "unit_price").distinct()


def dim_product_range(
    products: DataFrame,
    items: DataFrame,
    orders: DataFrame,
    first: dt.date | str,
    last: dt.date | str,
) -> DataFrame:
    """Daily product snapshot for every day from ``first`` to ``last`` inclusive.

    Each catalog row gets one row per day (a generator over the day range, so no
    join multiplies the catalog), then a left join on (product_id, date_key)
    adds one row per distinct price sold that day. The price is that day
    price, else the catalog price; prices never carry over between days, and
    products sold but absent from the catalog give no row.
    """
    first, last = _as_date(first), _as_date(last)
    if last < first:
        return products.sparkSession.createDataFrame(
            [], "product_id string, product_category string, product_brand string, "
            "product_name string, product_price decimal(10,2), date_key date"
        )
    days = products.select(
        "product_id",
        "product_category",
        "product_brand",
        "product_name",
        F.col("product_price").alias("catalog_price"),
        F.explode(F.sequence(F.lit(first), F.lit(last))).alias("date_key"),
    )
    sold = day_prices(items, orders, first, last).where(F.col("product_id").isNotNull())
    return days.join(sold, ["product_id", "date_key"], "left").select(
        "product_id",
        "product_category",
        "product_brand",
        "product_name",
        F.coalesce(F.col("unit_price"), F.col("catalog_price")).cast("decimal(10,2)").alias("product_price"),
        "date_key",
    )


def dim_product(products: DataFrame, items: DataFrame, orders: DataFrame, run_date: dt.date | str) -> DataFrame:
    """Product snapshot of one day: each catalog product at each price it sold at."""
    return dim_product_range(products, items, orders, run_date, run_date)
