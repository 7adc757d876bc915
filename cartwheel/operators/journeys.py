"""What visitors did before they bought: the last touch of a product, and paths through a visit."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.payloads import with_payload
from cartwheel.operators.ordered import deal_in_order, last_before
from cartwheel.schemas import SESSION_PAYLOAD

VISIT_STEPS = ("search", "product_view", "add_to_cart", "purchase")


def _bought(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Order lines with the user and time of their order, both NULL if that is missing."""
    placed = orders.select("order_id", "user_id", F.col("order_date").alias("time"))
    return items.select("order_item_id", "order_id", "product_id").join(placed, "order_id", "left")


def _touches(session_events: DataFrame) -> DataFrame:
    """Searches and product views with what they name: a lower-cased text or a product id."""
    named = session_events.where(
        F.col("event_type").isin("search", "product_view") & F.col("user_id").isNotNull() & F.col("timestamp").isNotNull()
    )
    target = F.when(F.col("event_type") == "search", F.lower("payload.search_query")).otherwise(F.col("payload.product_id"))
    return with_payload(named, SESSION_PAYLOAD, ["search_query", "product_id"]).select(
        "user_id", F.col("timestamp").alias("time"), "event_id", "event_type", target.alias("target")
    )


def last_touch(items: DataFrame, orders: DataFrame, session_events: DataFrame, products: DataFrame) -> DataFrame:
    """The last search or view of each order line's product by the same user before the order.

    Only products that a user bought matter. So each user's distinct searches are
    compared with the names of those products, not with the whole catalog, and only
    touches of bought products are kept. Touches and order lines then form one stream
    by user, product and time, in which each line looks back. The stream is dealt out by
    ranges, so a very busy user spans many tasks. Ties go to the largest event id.
    """
    lines = _bought(items, orders)
    names = products.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(F.lower(F.max("product_name")).alias("name"))
    wanted = (
        lines.where(F.col("user_id").isNotNull() & F.col("product_id").isNotNull())
        .select("user_id", "product_id")
        .distinct()
        .join(names, "product_id", "left")
    )
    touches = _touches(session_events)
    is_search = F.col("event_type") == "search"
    meant = (is_search & F.col("name").contains(F.col("target"))) | (~is_search & (F.col("target") == F.col("product_id")))
    matches = touches.select("user_id", "event_type", "target").distinct().join(wanted, "user_id").where(meant).drop("name")
    touch = F.struct("event_id", "event_type", F.col("time"))
    seen = touches.join(matches, ["user_id", "event_type", "target"]).select(
        "user_id",
        "product_id",
        "time",
        "event_id",
        touch.alias("touch"),
        F.when(is_search, F.col("event_id")).alias("search"),
    )
    # A line has no event id and so comes before touches of the same moment.
    keys, order = ["user_id", "product_id"], [F.col("time").asc(), F.col("event_id").asc()]
    stream = deal_in_order(lines.unionByName(seen, allowMissingColumns=True), keys, order)
    found = last_before(stream, keys, order, {"last": "touch", "search_event_id": "search"})
    return found.where(F.col("touch").isNull()).select(
        "order_item_id",
        "order_id",
        "product_id",
        F.col("last.event_id").alias("touch_event_id"),
        F.col("last.event_type").alias("touch_type"),
        F.col("last.time").alias("touch_time"),
        "search_event_id",
    )


def visit_paths(session_events: DataFrame, steps: tuple[str, ...] = VISIT_STEPS, limit_minutes: int = 30) -> DataFrame:
    """Every way through ``steps`` within one session that takes ``limit_minutes`` at most.

    A path starts at any event of the first type, and each further step is the next
    event of its type. Paths are put together from their ends: read backwards, an
    event of a type takes up the path that the last seen event of the following type
    began. That is one pass over the ordered events per step, without pairing events.
    """
    keys, order = ["session_id"], [F.col("timestamp").desc(), F.col("event_id").desc()]
    events = session_events.where(
        F.col("event_type").isin(*steps) & F.col("session_id").isNotNull() & F.col("timestamp").isNotNull()
    ).select("session_id", "timestamp", "event_id", "event_type")
    step = F.array(F.struct("event_id", "timestamp"))

    def onwards(rows: DataFrame, event_type: str) -> DataFrame:
        following = last_before(rows, keys, order, {"next": "path"})
        path = F.when(F.col("event_type") == event_type, F.concat(step, F.col("next")))
        # Stored, as every further step passes over the paths twice.
        return following.withColumn("path", path).drop("next").checkpoint()

    dealt = deal_in_order(events, keys, order)
    ends = dealt.withColumn("path", F.when(F.col("event_type") == steps[-1], step))
    paths = reduce(onwards, reversed(steps[:-1]), ends).where(F.col("path").isNotNull())
    lasting = F.element_at("path", -1)["timestamp"] - F.col("timestamp")
    return paths.where(lasting <= F.make_dt_interval(mins=F.lit(limit_minutes))).select(
        F.col("event_id").alias("start_event_id"),
        "session_id",
        F.transform("path", lambda s: s["event_id"]).alias("event_ids"),
        F.transform("path", lambda s: s["timestamp"]).alias("times"),
    )


def failed_login_runs(logins: DataFrame, min_failures: int = 3) -> DataFrame:
    """Unbroken runs of at least ``min_failures`` failed logins of one account.

    A run is known by the last attempt before it that did not fail. Attempts are
    dealt out by ranges of account and time, so the runs of a busy account are found in
    many tasks, and a run of any length is only ever summed up.
    """
    keys, order = ["user_id"], [F.col("timestamp").asc(), F.col("event_id").asc()]
    attempts = logins.where(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull()).select(
        "user_id", "timestamp", "event_id", "status", "ip_address"
    )
    failed = F.coalesce(F.col("status") == "failed", F.lit(False))
    other = F.struct("timestamp", "event_id", "status")
    dealt = deal_in_order(attempts.withColumn("other", F.when(~failed, other)), keys, order)
    marked = last_before(dealt, keys, order, {"before": "other"})
    failures = marked.where(failed)
    per_address = failures.groupBy("user_id", "before", "ip_address").agg(
        F.count("*").alias("attempts"),
        F.min(F.struct("timestamp", "event_id")).alias("first"),
        F.max("timestamp").alias("last"),
    )
    runs = (
        per_address.groupBy("user_id", "before")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("ended_at"),
            F.sum("attempts").alias("failures"),
            F.count("ip_address").alias("ip_count"),
        )
        .where(F.col("failures") >= min_failures)
    )
    # The attempt that ended a run looks back on the same one as the run itself.
    ended = marked.where(~failed).select("user_id", "before", F.when(F.col("status") == "success", F.col("timestamp")).alias("success_at"))
    same_run = (runs["user_id"] == ended["user_id"]) & runs["before"].eqNullSafe(ended["before"])
    return runs.join(ended, same_run, "left").select(
        F.col("first.event_id").alias("first_event_id"),
        runs["user_id"],
        "failures",
        F.col("first.timestamp").alias("started_at"),
        "ended_at",
        "ip_count",
        "success_at",
    )



def visits(session_events: DataFrame, pause_minutes: int = 30) -> DataFrame:
    """Each user's activity split into visits wherever more than ``pause_minutes`` pass without an event.

    Session ids last from login to login, so one may cover several visits and a visit
    several of them. Events without a user or time are left out. A visit is known by its
    first event, which later ones look back on, so a busy user's events span many tasks.
    """
    keys, order = ["user_id"], [F.col("timestamp").asc(), F.col("event_id").asc()]
    events = session_events.where(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull()).select(
        "user_id", "timestamp", "event_id", "session_id", "event_type"
    )
    following = last_before(deal_in_order(events, keys, order), keys, order, {"previous": "timestamp"})
    pause = F.col("timestamp") - F.col("previous") > F.make_dt_interval(mins=F.lit(pause_minutes))
    begins = F.when(F.coalesce(pause, F.lit(True)), F.struct("timestamp", "event_id"))
    # Stored, as looking back passes over the events twice.
    marked = following.withColumn("begins", begins).drop("previous").checkpoint()
    per_session = (
        last_before(marked, keys, order, {"began": "begins"})
        .groupBy("user_id", F.coalesce("begins", "began").alias("visit"), "session_id")
        .agg(
            F.max("timestamp").alias("last"),
            F.count("*").alias("events"),
            F.count_if(F.col("event_type") == "purchase").alias("bought"),
        )
    )
    return (
        per_session.groupBy("user_id", "visit")
        .agg(
            F.max("last").alias("ended_at"),
            F.sum("events").alias("event_count"),
            F.count("session_id").alias("session_count"),
            F.sum("bought").alias("purchases"),
        )
        .select(
            F.col("visit.event_id").alias("first_event_id"),
            "user_id",
            F.col("visit.timestamp").alias("started_at"),
            "ended_at",
            "event_count",
            "session_count",
            "purchases",
        )
    )
