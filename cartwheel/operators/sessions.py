"""Clickstream operators: typed payloads, search counts, cart replay, orders from purchases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions.money import cents, line_amount
from cartwheel.functions.payloads import with_payload
from cartwheel.operators.ordered import PART, deal_in_order
from cartwheel.schemas import SESSION_PAYLOAD

CART_EVENTS = ("add_to_cart", "remove_from_cart")
GRAM = 3


def _purchase_lines(contents: Column) -> Column:
    return F.transform(
        contents,
        lambda x: F.struct(
            x["product_id"].alias("product_id"),
            x["product_name"].alias("product_name"),
            x["product_category"].alias("product_category"),
            x["quantity"].alias("quantity"),
            cents(x["price"]).alias("price"),
        ),
    )


def session_details(session_events: DataFrame) -> DataFrame:
    """Every clickstream event with its payload keys as typed columns.

    Prices are rounded to cents with halves up from their JSON text; integer
    keys hold whole JSON numbers only. ``order_contents`` is set for purchases.
    """
    p = F.col("payload")
    text = ["page_name", "page_url", "referrer_url", "search_query"]
    return with_payload(session_events, SESSION_PAYLOAD).select(
        "event_id",
        "timestamp",
        "user_id",
        "session_id",
        "event_type",
        *[p.getField(c).alias(c) for c in text],
        p.getField("results_count").alias("results_count"),
        p.getField("product_id").alias("product_id"),
        p.getField("product_name").alias("product_name"),
        p.getField("product_category").alias("product_category"),
        cents(p.getField("product_price")).alias("product_price"),
        p.getField("quantity").alias("quantity"),
        cents(p.getField("cart_total")).alias("cart_total"),
        p.getField("items_count").alias("items_count"),
        p.getField("order_id").alias("order_id"),
        p.getField("rating").alias("rating"),
        p.getField("review_length").alias("review_length"),
        F.when(F.col("event_type") == "purchase", _purchase_lines(p.getField("order_contents"))).alias(
            "order_contents"
        ),
    )


def _grams(text: Column, size: int) -> Column:
    """Distinct substrings of ``size`` characters of ``text``."""
    starts = F.sequence(F.lit(1), F.greatest(F.char_length(text) - size + 1, F.lit(1)))
    return F.array_distinct(F.transform(starts, lambda i: F.substring(text, i, size)))


def search_result_counts(session_events: DataFrame, products: DataFrame) -> DataFrame:
    """For each search event, how many catalog names contain its query, ignoring case.

    Matching is an exact substring test, made scalable with a gram index
    instead of comparing every query with every name. Names are indexed by
    their distinct grams of 1 to ``GRAM`` characters. A name can contain a
    query only if it contains every gram of size ``k = min(len, GRAM)`` of the
    query, so each query is joined to the index on its rarest such gram and
    the few candidates are checked with ``contains``. Equal names are one entry
    of the index. A query of up to ``GRAM`` characters is itself a gram, whose
    number of names is known without that join. Each distinct
    lower-cased query is counted once and joined back to its events. An
    empty query matches every named product; a NULL one gives NULL.
    """
    searches = (
        with_payload(session_events.where(F.col("event_type") == "search"), SESSION_PAYLOAD, ["search_query"])
        .select("event_id", "session_id", "payload.search_query")
        .withColumn("_q", F.lower("search_query"))
    )
    names = (
        products.where(F.col("product_name").isNotNull())
        .groupBy(F.lower("product_name").alias("_name"))
        .agg(F.count("*").alias("_products"))
    )
    sized = F.array(
        *[F.struct(F.lit(k).alias("_size"), _grams(F.col("_name"), k).alias("_grams")) for k in range(1, GRAM + 1)]
    )
    index = (
        names.select("_name", "_products", F.explode(sized).alias("_g"))
        .select("_name", "_products", F.col("_g._size").alias("_size"), F.explode("_g._grams").alias("_gram"))
        .where(F.char_length("_gram") == F.col("_size"))
    )
    postings = index.groupBy("_size", "_gram").agg(F.sum("_products").alias("_df"))

    queries = searches.select("_q").distinct()
    size = F.least(F.char_length("_q"), F.lit(GRAM))
    q_grams = queries.select("_q", size.alias("_size"), F.explode(_grams(F.col("_q"), GRAM)).alias("_gram")).select(
        "_q", "_size", F.when(F.col("_size") < GRAM, F.col("_q")).otherwise(F.col("_gram")).alias("_gram")
    )
    rarest = (
        q_grams.join(postings, ["_size", "_gram"], "left")
        .groupBy("_q")
        .agg(F.min(F.struct(F.coalesce(F.col("_df"), F.lit(0)).alias("_df"), "_size", "_gram")).alias("_key"))
        .select("_q", "_key.*")
    )
    short = F.char_length("_q") <= GRAM
    matched = (
        rarest.where(~short)
        .join(index, ["_size", "_gram"])
        .where(F.col("_name").contains(F.col("_q")))
        .groupBy("_q")
        .agg(F.sum("_products").alias("_n"))
    )
    everything = names.agg(F.lit("").alias("_q"), F.sum("_products").alias("_n"))
    counts = matched.unionByName(rarest.where(short & (F.col("_q") != "")).select("_q", F.col("_df").alias("_n")))
    counts = counts.unionByName(everything)
    return searches.join(counts, "_q", "left").select(
        "event_id",
        "session_id",
        "search_query",
        F.when(F.col("_q").isNull(), F.lit(None).cast("long"))
        .otherwise(F.coalesce(F.col("_n"), F.lit(0)))
        .cast("long")
        .alias("result_count"),
    )


def cart_events(session_events: DataFrame) -> DataFrame:
    """Adds and removes of each session, with ``_valid`` marking those that can
    change a cart (a product and a quantity are present).

    Invalid events are kept as inert rows rather than filtered out: a filter
    on parsed fields would be pushed below the parse and make Spark parse every
    payload twice.
    """
    p = F.col("payload")
    changes = session_events.where(F.col("event_type").isin(*CART_EVENTS) & F.col("session_id").isNotNull())
    fields = ["product_id", "product_name", "quantity", "product_price"]
    return with_payload(changes, SESSION_PAYLOAD, fields).select(
        "session_id",
        "event_id",
        "timestamp",
        (F.col("event_type") == "add_to_cart").alias("_add"),
        (p.getField("product_id").isNotNull() & p.getField("quantity").isNotNull()).alias("_valid"),
        p.getField("product_id").alias("product_id"),
        p.getField("product_name").alias("product_name"),
        p.getField("quantity").alias("quantity"),
        cents(p.getField("product_price")).alias("price"),
    )


_GROUP = ["session_id", "product_id", "quantity"]
_LINE_COLUMNS = ["session_id", "event_id", "timestamp", "product_id", "product_name", "quantity", "price"]


def _steps(events: DataFrame) -> DataFrame:
    is_add = F.col("_add") & F.col("_valid")
    step = F.when(~F.col("_valid"), F.lit(0)).when(F.col("_add"), F.lit(1)).otherwise(F.lit(-1))
    return events.withColumn("_step", step).withColumn("_is_add", is_add.cast("int"))


def surviving_cart_lines(events: DataFrame) -> DataFrame:
    """Lines left in each cart after replaying its adds and removes in order.

    A remove deletes the earliest remaining line with the same product and
    quantity, so lines of different (product, quantity) never interact. Within
    one such group the cart behaves as a queue: removes pop the oldest add and
    do nothing when it is empty. Its final length is the running balance with
    the floor at zero, ``S_n - min(0, min_i S_i)``, and the survivors are the
    last that many adds.

    Running sums are taken within ranges of a group's events; a table with one
    row per range then gives each range the sums of those before it, the group's
    totals and its lowest running balance. So no group has to fit into one task.
    """
    order = [F.col("timestamp").asc_nulls_last(), F.col("event_id").asc()]
    keys = [*_GROUP, PART]
    so_far = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within = (
        deal_in_order(_steps(events), _GROUP, order)
        .withColumn("_s_in", F.sum("_step").over(so_far))
        .withColumn("_a_in", F.sum("_is_add").over(so_far))
    )
    before = Window.partitionBy(*_GROUP).orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*_GROUP)
    ranges = (
        within.groupBy(*keys)
        .agg(F.sum("_step").alias("_b_sum"), F.sum("_is_add").alias("_b_adds"), F.min("_s_in").alias("_b_low"))
        .withColumn("_off", F.coalesce(F.sum("_b_sum").over(before), F.lit(0)))
        .withColumn("_a_off", F.coalesce(F.sum("_b_adds").over(before), F.lit(0)))
        .withColumn("_final", F.sum("_b_sum").over(whole))
        .withColumn("_adds", F.sum("_b_adds").over(whole))
        .withColumn("_low", F.min(F.col("_off") + F.col("_b_low")).over(whole))
        .select(*keys, "_off", "_a_off", "_final", "_adds", "_low")
    )
    kept = F.col("_final") - F.least(F.lit(0), F.col("_low"))
    later = F.col("_adds") - F.col("_a_off") - F.col("_a_in")
    return within.join(ranges, keys).where((F.col("_is_add") == 1) & (later < kept)).select(*_LINE_COLUMNS)


def _carts_from_lines(lines: DataFrame) -> DataFrame:
    """Group surviving lines into one cart per session, in the order they were added."""
    ordered = lines.groupBy("session_id").agg(
        F.sort_array(
            F.collect_list(
                F.struct(
                    F.col("timestamp").isNull().alias("_late"),
                    "timestamp",
                    "event_id",
                    "product_id",
                    "product_name",
                    "quantity",
                    "price",
                )
            )
        ).alias("_lines")
    )
    cart = F.transform(
        "_lines",
        lambda x: F.struct(
            x["product_id"].alias("product_id"),
            x["product_name"].alias("product_name"),
            x["quantity"].alias("quantity"),
            x["price"].alias("price"),
        ),
    )
    return ordered.select("session_id", cart.alias("cart"), F.size(cart).cast("int").alias("line_count"))


def non_empty_carts(session_events: DataFrame) -> DataFrame:
    """Final carts of the sessions whose cart is not empty (no scan for the others)."""
    return _carts_from_lines(surviving_cart_lines(cart_events(session_events)))


def cart_state(session_events: DataFrame) -> DataFrame:
    """Final cart of every session: its surviving lines in the order they were added.

    Sessions without surviving lines get an empty cart; their ids come from a
    column-pruned distinct scan joined to the carts by session id.
    """
    carts = non_empty_carts(session_events)
    sessions = session_events.where(F.col("session_id").isNotNull()).select("session_id").distinct()
    empty = F.array().cast(carts.schema["cart"].dataType)
    return sessions.join(carts, "session_id", "left").select(
        "session_id",
        F.coalesce(F.col("cart"), empty).alias("cart"),
        F.coalesce(F.col("line_count"), F.lit(0)).cast("int").alias("line_count"),
    )


def checkout_summary(lines: DataFrame) -> DataFrame:
    """Value and line count (lines, not units) of every cart with surviving ``lines``.

    A cart with a line whose price or quantity is unknown has no value.
    """
    amount = line_amount(F.col("price"), F.col("quantity"))
    total = F.when(F.count(amount) == F.count("*"), F.sum(amount)).cast("decimal(12,2)")
    return lines.groupBy("session_id").agg(
        total.alias("cart_total"), F.count("*").cast("int").alias("items_count")
    )


def abandoned_carts(session_events: DataFrame) -> DataFrame:
    """Sessions ending with a non-empty cart and no purchase, with size and value."""
    summary = checkout_summary(surviving_cart_lines(cart_events(session_events)))
    per_session = (
        session_events.where(F.col("session_id").isNotNull())
        .groupBy("session_id")
        .agg(
            F.min_by(
                "user_id",
                F.struct(F.col("timestamp").isNull(), F.col("timestamp"), F.col("event_id")),
            ).alias("user_id"),
            F.max("timestamp").alias("last_event"),
            F.count_if(F.col("event_type") == "purchase").alias("_purchases"),
        )
    )
    return summary.join(per_session.where(F.col("_purchases") == 0), "session_id").select(
        "session_id",
        "user_id",
        F.col("items_count").cast("int").alias("line_count"),
        F.col("cart_total").alias("cart_value"),
        "last_event",
    )


def order_lines(session_events: DataFrame) -> DataFrame:
    """Order lines announced by purchase events, one per element of their contents."""
    purchases = with_payload(
        session_events.where(F.col("event_type") == "purchase"), SESSION_PAYLOAD, ["order_id", "order_contents"]
    ).select("event_id", "payload.order_id", F.col("payload.order_contents").alias("_contents"))
    # The outer form keeps Spark from inferring a non-empty-list filter, which it
    # would push below the parse and so parse every purchase payload twice.
    exploded = purchases.select(
        "event_id", "order_id", F.posexplode_outer("_contents").alias("_pos", "_line")
    ).where(F.col("_pos").isNotNull())
    unit_price = cents(F.col("_line.price"))
    return exploded.select(
        "event_id",
        (F.col("_pos") + 1).cast("int").alias("position"),
        "order_id",
        F.col("_line.product_id").alias("product_id"),
        F.col("_line.product_name").alias("product_name"),
        F.col("_line.product_category").alias("product_category"),
        F.col("_line.quantity").alias("quantity"),
        unit_price.alias("unit_price"),
        line_amount(unit_price, F.col("_line.quantity")).alias("line_total"),
    )


def purchase_line_check(session_events: DataFrame, items: DataFrame) -> DataFrame:
    """Compare each order's announced lines with its stored lines as multisets.

    Announced lines come from the order's first purchase event only: they are
    counted per event first, and of those few rows each order keeps the ones
    with its lowest event id. Both sides are tagged and unioned, counted per
    (order, product, quantity, price) and then per order, so the comparison
    needs no join and treats NULL parts as equal values.
    """
    per_event = order_lines(session_events).groupBy("order_id", "event_id", "product_id", "quantity", "unit_price").agg(
        F.count("*").alias("_a")
    )
    # Events without an order are dropped at the end, by a count: a filter on the
    # parsed id would parse every purchase twice. Until then each is its own group.
    unnamed = F.when(F.col("order_id").isNull(), F.col("event_id"))
    first = F.min("event_id").over(Window.partitionBy("order_id", unnamed))
    announced = per_event.withColumn("_first", first).where(F.col("event_id") == F.col("_first")).select(
        "order_id", "product_id", "quantity", "unit_price", "_a", F.lit(0).alias("_s")
    )
    stored = items.where(F.col("order_id").isNotNull()).select(
        "order_id", "product_id", "quantity", "unit_price", F.lit(0).alias("_a"), F.lit(1).alias("_s")
    )
    per_line = announced.unionByName(stored).groupBy("order_id", "product_id", "quantity", "unit_price").agg(
        F.sum("_a").alias("_a"), F.sum("_s").alias("_s")
    )
    per_order = per_line.groupBy("order_id").agg(
        F.sum("_a").cast("long").alias("announced_lines"),
        F.sum("_s").cast("long").alias("stored_lines"),
        F.bool_and(F.col("_a") == F.col("_s")).alias("_equal"),
        F.count("order_id").alias("_named"),
    )
    return per_order.where(F.col("_named") > 0).select(
        "order_id",
        "announced_lines",
        "stored_lines",
        ((F.col("announced_lines") > 0) & (F.col("stored_lines") > 0) & F.col("_equal")).alias("matches"),
    )
