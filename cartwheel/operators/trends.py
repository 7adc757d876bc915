"""Figures over time and over levels: active users, sales, delivery times and search terms."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cartwheel.functions.payloads import with_payload
from cartwheel.functions.timefn import hours_between
from cartwheel.schemas import SESSION_PAYLOAD

# Active users --------------------------------------------------------------------


def active_users(logins: DataFrame, days: int = 28) -> DataFrame:
    """Distinct users with a login attempt in the ``days`` days up to each day of the log.

    A user is reduced to the set of their login days, whatever the number of their
    attempts. Each of these days covers itself and those after it, less what the day
    before it already covers. So the stretches of a user never overlap, and adding up
    where stretches start and end gives exact numbers for every day.
    """
    day = F.to_date("timestamp").alias("day")
    dated = logins.where(F.col("timestamp").isNotNull())
    per_user = dated.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.sort_array(F.collect_set(day)).alias("days"))

    def changes(this: Column, i: Column) -> Column:
        start = F.greatest(this, F.date_add(F.get("days", i - 1), days))
        one = lambda day, users: F.struct(day.alias("day"), F.lit(users).alias("users"))
        return F.array(one(start, 1), one(F.date_add(this, days), -1))

    moves = per_user.select(F.inline(F.flatten(F.transform("days", changes))))
    calendar = dated.agg(F.min(day).alias("first"), F.max(day).alias("last")).where(F.col("first").isNotNull())
    every_day = calendar.select(F.explode(F.sequence("first", "last")).alias("day"), F.lit(0).alias("users"))
    # One row per calendar day is left, so the running sum may take a single task.
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    daily = every_day.unionByName(moves).groupBy("day").agg(F.sum("users").alias("change"), F.count_if(F.col("users") == 0).alias("in_log"))
    running = daily.withColumn("active_users", F.sum("change").over(so_far))
    return running.where(F.col("in_log") > 0).select("day", F.col("active_users").cast("long").alias("active_users"))


# Sales -----------------------------------------------------------------------------


def revenue_levels(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Units, sales and orders by month, category and brand, by every combination of them, and in total.

    Lines are first added up per order within the finest level; one pass over these
    sums then gives all eight levels. The flags tell a missing value from a total.
    """
    features = ["month", "category", "brand"]
    month = F.trunc(F.to_date("order_date"), "month").alias("month")
    category = F.lower(F.trim("product_category")).alias("category")
    amount = (F.col("unit_price") * F.col("quantity")).cast("decimal(22,2)")
    lines = (
        items.select("order_id", "product_id", "quantity", amount.alias("amount"))
        .join(orders.select("order_id", month), "order_id", "left")
        .join(products.select("product_id", category, F.col("product_brand").alias("brand")), "product_id", "left")
        .groupBy(*features, "order_id")
        .agg(F.sum("quantity").alias("quantity"), F.sum("amount").alias("amount"))
    )
    return (
        lines.cube(*features)
        .agg(
            *[(F.grouping(feature) == 0).alias(f"by_{feature}") for feature in features],
            F.count_distinct("order_id").alias("order_count"),
            F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("units"),
            F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(22,2)").alias("sales"),
        )
        .select(*[f"by_{feature}" for feature in features], *features, "order_count", "units", "sales")
    )


# Delivery times ----------------------------------------------------------------------

#: Size of a summary of delivery times: its ranks are off by about 0.15% at most.
SKETCH_SIZE = 4000


def delivery_time_summaries(status: DataFrame) -> DataFrame:
    """One summary of fixed size per carrier and delivery day: carrier, day, times (a quantile sketch)."""
    shipped = F.when(F.col("status") == "shipped", F.struct("timestamp", "status_event_id", "carrier"))
    delivered = F.when(F.col("status") == "delivered", F.col("timestamp"))
    hours = hours_between(F.col("shipped.timestamp"), F.col("delivered"))
    return (
        status.where(F.col("order_id").isNotNull() & F.col("timestamp").isNotNull())
        .groupBy("order_id")
        .agg(F.min(shipped).alias("shipped"), F.min(delivered).alias("delivered"))
        .select("shipped.carrier", F.to_date("delivered").alias("day"), hours.alias("hours"))
        .where(F.col("hours") >= 0)
        .groupBy("carrier", "day")
        .agg(F.kll_sketch_agg_double("hours", SKETCH_SIZE).alias("times"))
    )


def delivery_time_percentiles(summaries: DataFrame, period: Column, shares: tuple[float, ...] = (0.5, 0.9, 0.99)) -> DataFrame:
    """Number of deliveries and percentiles of their hours per carrier and ``period``, from daily summaries alone.

    ``period`` is any grouping of the column ``day``, such as its month.
    """
    merged = summaries.groupBy("carrier", period).agg(F.kll_merge_agg_double("times", SKETCH_SIZE).alias("times"))
    hours = [F.kll_sketch_get_quantile_double("times", F.lit(q)).alias(f"p{round(q * 100)}_hours") for q in shares]
    return merged.select(*merged.columns[:-1], F.kll_sketch_get_n_double("times").alias("deliveries"), *hours)


# Search terms --------------------------------------------------------------------------

TERM_SUMMARY = "day date, terms array<string>, counts array<long>, missed long, searches long"


class TermCounts:
    """Counts of the most frequent terms, at most ``size`` of them after ``shrink``.

    Shrinking takes the count of the first term beyond ``size`` off all terms, and
    those left with nothing go. Every unit is taken off more than ``size`` terms at
    once, so no count is short by more than ``searches / (size + 1)``. ``missed`` is
    what was taken off. The same holds for counts that were merged.
    """

    def __init__(self, size: int) -> None:
        self.size, self.counts, self.missed, self.searches = size, {}, 0, 0

    def add(self, terms: Iterable[tuple[str, int]], missed: int, searches: int) -> None:
        for term, n in terms:
            self.counts[term] = self.counts.get(term, 0) + n
        self.missed += missed
        self.searches += searches
        if len(self.counts) > 2 * self.size:
            self.shrink()

    def shrink(self) -> None:
        if len(self.counts) > self.size:
            off = sorted(self.counts.values(), reverse=True)[self.size]
            self.counts = {term: n - off for term, n in self.counts.items() if n > off}
            self.missed += off


def _summaries(size: int, add: Callable[[pa.RecordBatch, Callable[[object], TermCounts]], None]):
    """A task that feeds its rows to ``add`` and hands on one summary per day."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        days: dict[object, TermCounts] = {}
        for batch in batches:
            add(batch, lambda day: days.setdefault(day, TermCounts(size)))
        for held in days.values():
            held.shrink()
        columns = [
            pa.array(list(days), pa.date32()),
            pa.array([list(d.counts) for d in days.values()], pa.list_(pa.string())),
            pa.array([list(d.counts.values()) for d in days.values()], pa.list_(pa.int64())),
            pa.array([d.missed for d in days.values()], pa.int64()),
            pa.array([d.searches for d in days.values()], pa.int64()),
        ]
        yield pa.RecordBatch.from_arrays(columns, ["day", "terms", "counts", "missed", "searches"])

    return run


def _add_searches(batch: pa.RecordBatch, of_day: Callable[[object], TermCounts]) -> None:
    counted = pa.Table.from_batches([batch]).group_by(["day", "term"]).aggregate([([], "count_all")])
    for row in counted.to_pylist():
        of_day(row["day"]).add([(row["term"], row["count_all"])], 0, row["count_all"])


def _add_summaries(batch: pa.RecordBatch, of_day: Callable[[object], TermCounts]) -> None:
    for row in batch.to_pylist():
        of_day(row["day"]).add(zip(row["terms"], row["counts"]), row["missed"], row["searches"])


def search_term_summaries(session_events: DataFrame, size: int = 1000) -> DataFrame:
    """One summary per day of what was searched: up to ``size`` terms with their counts.

    Each task sums up its own rows first. So a day costs one small row per task before
    the summaries of its parts are merged, however many terms there are.
    """
    searches = session_events.where((F.col("event_type") == "search") & F.col("timestamp").isNotNull())
    term = F.lower(F.trim("payload.search_query")).alias("term")
    terms = with_payload(searches, SESSION_PAYLOAD, ["search_query"]).select(F.to_date("timestamp").alias("day"), term)
    parts = terms.where(F.col("term") != "").mapInArrow(_summaries(size, _add_searches), TERM_SUMMARY)
    return parts.repartition("day").mapInArrow(_summaries(size, _add_summaries), TERM_SUMMARY)


def top_search_terms(summaries: DataFrame, percent: float = 1.0) -> DataFrame:
    """Terms with at least ``percent`` of a day's searches, with bounds on how often each was searched."""
    found = summaries.select("day", "searches", "missed", F.explode(F.arrays_zip("terms", "counts")).alias("t"))
    high = F.col("t.counts") + F.col("missed")
    return found.where(100 * high >= percent * F.col("searches")).select(
        "day", F.col("t.terms").alias("term"), "searches", F.col("t.counts").alias("count_low"), high.alias("count_high")
    )
