"""Declared schemas of the raw shop tables and of their JSON payloads.

Raw tables are always read with these schemas, never inferred, so a file whose
columns drift fails loudly instead of silently changing types downstream.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(10, 2)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


LOGIN_EVENTS = _struct(
    ("event_id", LongType()),
    ("timestamp", TimestampNTZType()),
    ("user_id", StringType()),
    ("session_id", StringType()),
    ("status", StringType()),
    ("ip_address", StringType()),
    ("parameters", StringType()),
)

SIGNUP_EVENTS = _struct(
    ("signup_id", LongType()),
    ("user_id", StringType()),
    ("timestamp", TimestampNTZType()),
    ("email", StringType()),
    ("first_name", StringType()),
    ("last_name", StringType()),
    ("address", StringType()),
    ("city", StringType()),
    ("state", StringType()),
    ("postal_code", StringType()),
    ("country", StringType()),
    ("signup_method", StringType()),
)

SESSION_EVENTS = _struct(
    ("event_id", LongType()),
    ("timestamp", TimestampNTZType()),
    ("user_id", StringType()),
    ("session_id", StringType()),
    ("event_type", StringType()),
    ("parameters", StringType()),
)

SHOP_ORDERS = _struct(
    ("order_id", StringType()),
    ("order_date", TimestampNTZType()),
    ("user_id", StringType()),
    ("session_id", StringType()),
    ("subtotal", MONEY),
    ("discount_amount", MONEY),
    ("tax", MONEY),
    ("shipping", MONEY),
    ("total", MONEY),
)

ORDER_ITEMS = _struct(
    ("order_item_id", LongType()),
    ("order_id", StringType()),
    ("product_id", StringType()),
    ("product_name", StringType()),
    ("product_category", StringType()),
    ("quantity", IntegerType()),
    ("unit_price", MONEY),
    ("line_total", MONEY),
)

PRODUCTS = _struct(
    ("product_id", StringType()),
    ("product_name", StringType()),
    ("product_category", StringType()),
    ("product_price", MONEY),
    ("product_brand", StringType()),
    ("created_at", TimestampNTZType()),
)

ORDER_STATUS_EVENTS = _struct(
    ("status_event_id", LongType()),
    ("order_id", StringType()),
    ("status", StringType()),
    ("timestamp", TimestampNTZType()),
    ("tracking_number", StringType()),
    ("carrier", StringType()),
    ("notes", StringType()),
)

REFUND_RETURN_EVENTS = _struct(
    ("event_id", LongType()),
    ("order_id", StringType()),
    ("event_type", StringType()),
    ("event_date", TimestampNTZType()),
    ("refund_amount", MONEY),
    ("returned_items", StringType()),
    ("reason", StringType()),
    ("status", StringType()),
)

# Raw table name -> declared schema. The first column of each is its key.
RAW_TABLES: dict[str, StructType] = {
    "login_events": LOGIN_EVENTS,
    "signup_events": SIGNUP_EVENTS,
    "session_events": SESSION_EVENTS,
    "shop_orders": SHOP_ORDERS,
    "order_items": ORDER_ITEMS,
    "products": PRODUCTS,
    "order_status_events": ORDER_STATUS_EVENTS,
    "refund_return_events": REFUND_RETURN_EVENTS,
}

# Column holding JSON text, per raw table that has one.
JSON_COLUMNS: dict[str, str] = {
    "login_events": "parameters",
    "session_events": "parameters",
    "refund_return_events": "returned_items",
}


# Time column of each event table; other tables are ordered by their key.
TIME_COLUMNS: dict[str, str] = {
    "login_events": "timestamp",
    "signup_events": "timestamp",
    "session_events": "timestamp",
    "shop_orders": "order_date",
    "order_status_events": "timestamp",
    "refund_return_events": "event_date",
}


def key_column(table: str) -> str:
    """The key column of a raw table: its first declared column."""
    return RAW_TABLES[table].fieldNames()[0]


# Login payload: every key is read as text. The device type misspelling
# `broswer` is data, so both `browser` and `app_version` stay optional.
LOGIN_PAYLOAD = _struct(
    ("device_type", StringType()),
    ("os", StringType()),
    ("mac_address", StringType()),
    ("login_method", StringType()),
    ("country", StringType()),
    ("city", StringType()),
    ("browser", StringType()),
    ("app_version", StringType()),
    ("failure_reason", StringType()),
)

# One element of a purchase's order_contents. Prices are kept as JSON text and
# converted to exact decimals afterwards, so float noise rounds half up.
PURCHASE_LINE_TEXT = _struct(
    ("product_id", StringType()),
    ("product_name", StringType()),
    ("product_category", StringType()),
    ("quantity", IntegerType()),
    ("price", StringType()),
)

# Superset of the keys of every clickstream event type.
SESSION_PAYLOAD = _struct(
    ("page_name", StringType()),
    ("page_url", StringType()),
    ("referrer_url", StringType()),
    ("search_query", StringType()),
    ("results_count", IntegerType()),
    ("product_id", StringType()),
    ("product_name", StringType()),
    ("product_category", StringType()),
    ("product_price", StringType()),
    ("quantity", IntegerType()),
    ("cart_total", StringType()),
    ("items_count", IntegerType()),
    ("order_id", StringType()),
    ("rating", IntegerType()),
    ("review_length", IntegerType()),
    ("order_contents", ArrayType(PURCHASE_LINE_TEXT)),
)
