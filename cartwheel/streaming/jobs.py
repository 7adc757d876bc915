"""Streaming jobs. Each returns the started query; ``read_*`` reads its sink."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    ArrayType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from cartwheel.operators.lifecycle import LIFECYCLE_STEPS
from cartwheel.operators.sessions import CART_EVENTS, cart_state
from cartwheel.operators.staging import stg_login_events
from cartwheel.sources.store import read_changes, write_changes
from cartwheel.streaming.common import run

# Login staging -------------------------------------------------------------------


def stream_login_staging(
    logins: DataFrame, sink: str, checkpoint: str, as_of: dt.datetime, continuous: bool = False
) -> StreamingQuery:
    """Stage each arriving login row; the file sink commits each micro-batch
    exactly once, so a restart neither loses nor repeats rows."""
    staged = stg_login_events(logins, as_of)
    return run(staged.writeStream.format("parquet").outputMode("append").option("path", sink), checkpoint, continuous)


# Event type counts ---------------------------------------------------------------


def stream_event_type_counts(
    session_events: DataFrame, sink: str, checkpoint: str, continuous: bool = False
) -> StreamingQuery:
    """Running count per event type (NULL is one type), rewritten in full each
    micro-batch from the complete-mode result, which has one row per type."""
    counts = session_events.groupBy("event_type").agg(F.count(F.lit(1)).alias("event_count"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(sink)

    return run(counts.writeStream.outputMode("complete").foreachBatch(publish), checkpoint, continuous)


EVENT_TYPE_COUNTS = StructType([StructField("event_type", StringType()), StructField("event_count", LongType())])


# Daily logins --------------------------------------------------------------------

DAY_USER = StructType(
    [
        StructField("event_date", DateType()),
        StructField("user_id", StringType()),
        StructField("attempts", LongType()),
    ]
)


def stream_daily_logins(logins: DataFrame, sink: str, checkpoint: str, continuous: bool = False) -> StreamingQuery:
    """Per-day attempts and exact distinct users, correct for rows days late.

    The state store keeps a running count per (day, user) with no watermark,
    so no late row is ever dropped. Each micro-batch upserts the changed
    (day, user) counts; they are absolute, so a replayed batch writes the same
    values again.
    """
    pairs = (
        logins.select(F.to_date("timestamp").alias("event_date"), "user_id")
        .where(F.col("event_date").isNotNull())
        .groupBy("event_date", "user_id")
        .agg(F.count(F.lit(1)).alias("attempts"))
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_changes(batch, batch_id, sink, DAY_USER)

    return run(pairs.writeStream.outputMode("update").foreachBatch(publish), checkpoint, continuous)


def read_daily_logins(spark: SparkSession, sink: str) -> DataFrame:
    """The per-day summary from the (day, user) table."""
    return (
        read_changes(spark, sink, ["event_date", "user_id"], DAY_USER)
        .groupBy("event_date")
        .agg(F.sum("attempts").cast("long").alias("events"), F.count("user_id").alias("unique_users"))
    )


# Latest status ---------------------------------------------------------------------

CURRENT_STATUS = StructType(
    [
        StructField("order_id", StringType()),
        StructField("status", StringType()),
        StructField("timestamp", TimestampNTZType()),
        StructField("status_event_id", LongType()),
    ]
)


def stream_latest_status(status: DataFrame, sink: str, checkpoint: str, continuous: bool = False) -> StreamingQuery:
    """Keep each order's current status as events stream in, in any order.

    The state store holds one best event per order (latest time, then highest
    id; a NULL time only if nothing else exists), so an event that arrives
    after a later-dated one does not replace it. Changed orders are upserted by
    order id.
    """
    rank = F.struct(F.col("timestamp").isNotNull(), F.col("timestamp"), F.col("status_event_id"))
    best = (
        status.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.max(F.struct(rank.alias("_rank"), F.struct("status", "timestamp", "status_event_id").alias("_event"))).alias("_best"))
        .select("order_id", "_best._event.status", "_best._event.timestamp", "_best._event.status_event_id")
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_changes(batch, batch_id, sink, CURRENT_STATUS)

    return run(best.writeStream.outputMode("update").foreachBatch(publish), checkpoint, continuous)


def read_latest_status(spark: SparkSession, sink: str) -> DataFrame:
    return read_changes(spark, sink, ["order_id"], CURRENT_STATUS)


# Overdue deliveries ----------------------------------------------------------------

#: The longest time from shipping to delivery that the lifecycle rules allow.
DELIVERY_HOURS = next(longest for before, after, _, longest in LIFECYCLE_STEPS if (before, after) == ("shipped", "delivered"))

SHIPMENTS = StructType(
    [
        StructField("order_id", StringType()),
        StructField("shipped_at", TimestampNTZType()),
        StructField("carrier", StringType()),
        StructField("delivered", ArrayType(TimestampNTZType())),
        StructField("latest", TimestampNTZType()),
    ]
)


def stream_shipments(status: DataFrame, sink: str, checkpoint: str, continuous: bool = False) -> StreamingQuery:
    """Keep each order's first shipment and its delivery times as status events stream in, in any order.

    Events come late by up to months, so no watermark drops any. The state of an order is
    its earliest shipped event and its few delivery times; ``latest`` is the newest time
    among its events. ``overdue_deliveries`` reads the result at any moment.
    """
    shipped = F.struct("timestamp", "status_event_id", "carrier")
    delivered = F.when(F.col("status") == "delivered", F.col("timestamp"))
    orders = (
        status.where(F.col("timestamp").isNotNull())
        .groupBy("order_id")
        .agg(
            F.min(F.when(F.col("status") == "shipped", shipped)).alias("shipped"),
            F.collect_set(delivered).alias("delivered"),
            F.max("timestamp").alias("latest"),
        )
        .select("order_id", F.col("shipped.timestamp").alias("shipped_at"), "shipped.carrier", "delivered", "latest")
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_changes(batch, batch_id, sink, SHIPMENTS)

    return run(orders.writeStream.outputMode("update").foreachBatch(publish), checkpoint, continuous)


def overdue_deliveries(spark: SparkSession, sink: str) -> DataFrame:
    """Shipped orders that had no delivery in time when the newest event so far took place.

    It can be read while the stream runs. An order is listed once; a delivery in time
    that becomes known later takes it off again.
    """
    orders = read_changes(spark, sink, ["order_id"], SHIPMENTS)
    due = F.col("shipped_at") + F.make_dt_interval(hours=F.lit(int(DELIVERY_HOURS)))
    in_time = F.exists("delivered", lambda t: (t >= F.col("shipped_at")) & (t <= F.col("due_at")))
    return (
        orders.withColumn("due_at", due)
        .where(F.col("order_id").isNotNull() & ~in_time & (F.col("due_at") < orders.agg(F.max("latest")).scalar()))
        .select("order_id", "shipped_at", "due_at", "carrier")
    )


# Users without signup --------------------------------------------------------------

USER_SIGNUP_STATE = StructType(
    [
        StructField("user_id", StringType()),
        StructField("first_login", TimestampNTZType()),
        StructField("logins", LongType()),
        StructField("signups", LongType()),
    ]
)


def stream_users_without_signup(
    logins: DataFrame, signups: DataFrame, sink: str, checkpoint: str, continuous: bool = False
) -> StreamingQuery:
    """Continuously track, per user, the first login and whether a signup exists.

    Both streams feed one keyed aggregation, so a signup arriving after the
    user's logins flips the user out of the result. A signup with a NULL user
    id matches nobody and is ignored.
    """
    both = logins.select(
        "user_id",
        F.col("timestamp").alias("login_ts"),
        F.lit(1).alias("is_login"),
        F.lit(0).alias("is_signup"),
    ).unionByName(
        signups.where(F.col("user_id").isNotNull()).select(
            "user_id",
            F.lit(None).cast("timestamp_ntz").alias("login_ts"),
            F.lit(0).alias("is_login"),
            F.lit(1).alias("is_signup"),
        )
    )
    per_user = both.groupBy("user_id").agg(
        F.min("login_ts").alias("first_login"),
        F.sum("is_login").cast("long").alias("logins"),
        F.sum("is_signup").cast("long").alias("signups"),
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_changes(batch, batch_id, sink, USER_SIGNUP_STATE)

    return run(per_user.writeStream.outputMode("update").foreachBatch(publish), checkpoint, continuous)


def read_users_without_signup(spark: SparkSession, sink: str) -> DataFrame:
    return (
        read_changes(spark, sink, ["user_id"], USER_SIGNUP_STATE)
        .where((F.col("logins") > 0) & (F.col("signups") == 0))
        .select("user_id", "first_login")
    )


# Cart state ----------------------------------------------------------------------

CART_LINE = StructType(
    [
        StructField("product_id", StringType()),
        StructField("product_name", StringType()),
        StructField("quantity", IntegerType()),
        StructField("price", DecimalType(10, 2)),
    ]
)
CART = StructType(
    [
        StructField("session_id", StringType()),
        StructField("cart", ArrayType(CART_LINE)),
        StructField("line_count", IntegerType()),
    ]
)


def stream_cart_state(session_events: DataFrame, sink: str, checkpoint: str, continuous: bool = False) -> StreamingQuery:
    """Maintain each session's cart as events stream in, in event-time order.

    The state store keeps each session's cart events. Sessions that a micro-batch
    touches are replayed from all of theirs by the batch operator ``cart_state``,
    so a late event takes effect where its time puts it. Every session gets a row,
    empty carts included. Changed carts are upserted by session id.
    """
    event = F.when(
        F.col("event_type").isin(*CART_EVENTS), F.struct("event_id", "timestamp", "event_type", "parameters")
    )
    kept = (
        session_events.where(F.col("session_id").isNotNull())
        .groupBy("session_id")
        .agg(F.collect_list(event).alias("_events"))
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        touched = batch.select("session_id", F.explode_outer("_events").alias("_event"))
        write_changes(cart_state(touched.select("session_id", "_event.*").checkpoint()), batch_id, sink, CART)

    return run(kept.writeStream.outputMode("update").foreachBatch(publish), checkpoint, continuous)


def read_cart_state(spark: SparkSession, sink: str) -> DataFrame:
    return read_changes(spark, sink, ["session_id"], CART)
