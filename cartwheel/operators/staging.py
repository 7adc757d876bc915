"""Staging layer: one projection per raw table.

None of these filters, joins or de-duplicates. Dates and hours come from the
raw, unrounded time; ``event_timestamp`` is that time rounded to the nearest
second, and ``load_timestamp`` is the run's ``as_of`` rounded likewise. Each is
a single ``select``, so it streams as well as it batches and Catalyst prunes
whatever a downstream model does not read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.payloads import with_payload
from cartwheel.functions.timefn import as_timestamp, round_to_second
from cartwheel.schemas import LOGIN_PAYLOAD


def _load_ts(as_of: dt.datetime | str):
    return round_to_second(as_timestamp(as_of)).alias("load_timestamp")


def _date_hour(ts: str, date_name: str, hour_name: str):
    return [F.to_date(F.col(ts)).alias(date_name), F.hour(F.col(ts)).cast("int").alias(hour_name)]


def stg_login_events(logins: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Login attempts with payload fields as columns (``os`` becomes ``operating_system``)."""
    fields = ["device_type", "app_version", "country", "login_method", "os", "mac_address"]
    return with_payload(logins, LOGIN_PAYLOAD, fields).select(
        "event_id",
        *_date_hour("timestamp", "event_date", "event_hour"),
        "user_id",
        "session_id",
        "status",
        "ip_address",
        "payload.device_type",
        "payload.app_version",
        "payload.country",
        "payload.login_method",
        F.col("payload.os").alias("operating_system"),
        "payload.mac_address",
        _load_ts(as_of),
        round_to_second(F.col("timestamp")).alias("event_timestamp"),
    )


def stg_signup_events(signups: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Signups with a joined full name that is NULL when either part is NULL."""
    return signups.select(
        "signup_id",
        "user_id",
        *_date_hour("timestamp", "signup_date", "signup_hour"),
        "signup_method",
        "email",
        "first_name",
        "last_name",
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("full_name"),
        "address",
        "country",
        "city",
        "state",
        "postal_code",
        _load_ts(as_of),
        round_to_second(F.col("timestamp")).alias("event_timestamp"),
    )


def stg_session_events(events: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Clickstream events; the payload stays as its original JSON text."""
    return events.select(
        "event_id",
        *_date_hour("timestamp", "session_date", "session_hour"),
        "user_id",
        "session_id",
        "event_type",
        "parameters",
        _load_ts(as_of),
        round_to_second(F.col("timestamp")).alias("event_timestamp"),
    )


def stg_orders(orders: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Orders with ``order_date`` as a date; amounts pass through unchanged."""
    return orders.select(
        "order_id",
        *_date_hour("order_date", "order_date", "order_hour"),
        "user_id",
        "session_id",
        "subtotal",
        "discount_amount",
        "tax",
        "shipping",
        "total",
        _load_ts(as_of),
        round_to_second(F.col("order_date")).alias("event_timestamp"),
    )


def stg_order_items(items: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Order lines unchanged, plus a load time."""
    return items.select(
        "order_item_id",
        "order_id",
        "product_id",
        "product_name",
        "product_category",
        "quantity",
        "unit_price",
        "line_total",
        _load_ts(as_of),
    )


def stg_products(products: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Catalog rows unchanged (categories are not cleaned), creation time rounded."""
    return products.select(
        "product_id",
        "product_name",
        "product_category",
        "product_price",
        "product_brand",
        _load_ts(as_of),
        round_to_second(F.col("created_at")).alias("created_timestamp"),
    )


def stg_order_status_events(status: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """The status log; repeated and conflicting statuses are kept."""
    return status.select(
        "status_event_id",
        *_date_hour("timestamp", "order_status_date", "order_status_hour"),
        "order_id",
        "status",
        "tracking_number",
        "carrier",
        "notes",
        _load_ts(as_of),
        round_to_second(F.col("timestamp")).alias("event_timestamp"),
    )


def stg_refund_return_events(refunds: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Refunds and returns; returned lines stay as their original JSON text."""
    return refunds.select(
        "event_id",
        *_date_hour("event_date", "refund_return_date", "refund_return_hour"),
        "order_id",
        "event_type",
        "refund_amount",
        "returned_items",
        "reason",
        "status",
        _load_ts(as_of),
        round_to_second(F.col("event_date")).alias("event_timestamp"),
    )


# Staging model name -> (raw table it projects, projection).
STAGING_MODELS = {
    "stg_login_events": ("login_events", stg_login_events),
    "stg_signup_events": ("signup_events", stg_signup_events),
    "stg_session_events": ("session_events", stg_session_events),
    "stg_orders": ("shop_orders", stg_orders),
    "stg_order_items": ("order_items", stg_order_items),
    "stg_products": ("products", stg_products),
    "stg_order_status_events": ("order_status_events", stg_order_status_events),
    "stg_refund_return_events": ("refund_return_events", stg_refund_return_events),
}
