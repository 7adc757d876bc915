"""Cleaning jobs that set rows aside: repeated clickstream events and rows with broken links."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.sources.store import replace_table

# Child table, column, parent table; the parent's column has the same name.
LINKS = (
    ("session_events", "session_id", "login_events"),
    ("session_events", "user_id", "login_events"),
    ("shop_orders", "session_id", "login_events"),
    ("shop_orders", "user_id", "login_events"),
    ("signup_events", "user_id", "login_events"),
    ("order_items", "order_id", "shop_orders"),
    ("order_items", "product_id", "products"),
    ("order_status_events", "order_id", "shop_orders"),
    ("refund_return_events", "order_id", "shop_orders"),
)

PARENTS = sorted({(parent, column) for _, column, parent in LINKS})

LINK_COLUMNS = ["child_table", "column_name", "parent_table"]

# A link's missing values go whole to every task up to this many bytes; more are divided among the tasks.
BROADCAST_BYTES = 16 << 20


def clean_session_events(spark: SparkSession, session_events: DataFrame, clean_path: str, surplus_path: str) -> DataFrame:
    """Keep one row of each event that was stored several times under new ids.

    Rows are copies if they agree in every column but ``event_id``, NULLs agreeing
    with NULLs. The copy with the smallest id stays, with the number of ``copies``;
    the others are written to ``surplus_path``. Both tables are replaced. Event ids
    must be unique. Copies are counted in the map tasks first, so an event stored
    very often is no burden to one task.
    """
    content = [c for c in session_events.columns if c != "event_id"]
    events = session_events.groupBy(*content).agg(F.min("event_id").alias("event_id"), F.count("*").alias("copies"))
    replace_table(events.select("event_id", *content, "copies"), clean_path)
    clean = spark.read.parquet(clean_path)
    replace_table(session_events.join(clean.select("event_id"), "event_id", "left_anti"), surplus_path)
    return clean


def broken_links(spark: SparkSession, tables: dict[str, DataFrame], orphans_path: str) -> DataFrame:
    """Count, for each link between raw tables, the rows that are linked, NULL or name a missing parent.

    The orphan rows are written to ``orphans_path`` with the link they break, the
    value that isn't there, and the whole row as JSON. Only distinct values are
    compared with the parent; the rows are then picked by the values found missing.
    Rows are never sorted for that, and not moved either if few values are missing,
    so the memory of a task doesn't follow the width or number of the rows.
    """

    def link(child: str, column: str, parent: str) -> list:
        return [F.lit(v).alias(n) for n, v in zip(LINK_COLUMNS, (child, column, parent))]

    def marked(table: str, column: str, parent: str, links: int, there: bool) -> DataFrame:
        return tables[table].where(F.col(column).isNotNull()).select(
            F.lit(PARENTS.index((parent, column))).alias("parent"),
            F.col(column).alias("value"),
            F.lit(links).alias("links"),
            F.lit(there).alias("there"),
        )

    def orphans(number: int, child: str, column: str, parent: str) -> DataFrame:
        rows = tables[child].where(F.col(column).isNotNull())
        values = missing.where(F.getbit("links", F.lit(number)) == 1).select(F.col("value").alias(column))
        few = (sizes[number] or 0) <= BROADCAST_BYTES
        return rows.join(values.hint("broadcast" if few else "shuffle_hash"), column, "left_semi").select(
            *link(child, column, parent), F.col(column).alias("value"), F.to_json(F.struct(*rows.columns)).alias("row")
        )

    def filled(child: str, column: str, parent: str) -> DataFrame:
        return tables[child].agg(F.count("*").alias("_rows"), F.count(column).alias("_filled")).select(
            *link(child, column, parent), "_rows", "_filled"
        )

    # One row per value of a parent's column, with a bit for each link whose child names it.
    sides = [marked(child, column, parent, 1 << i, False) for i, (child, column, parent) in enumerate(LINKS)]
    sides += [marked(parent, column, parent, 0, True) for parent, column in PARENTS]
    values = reduce(DataFrame.unionByName, sides).groupBy("parent", "value")
    missing = values.agg(F.bit_or("links").alias("links"), F.bool_or("there").alias("there")).where(~F.col("there")).persist()
    try:
        # A value takes some 50 bytes in a hash table besides its text.
        size = F.octet_length("value") + 50
        sizes = missing.agg(*[F.sum(F.getbit("links", F.lit(i)) * size) for i in range(len(LINKS))]).first()
        replace_table(reduce(DataFrame.unionByName, [orphans(i, *parts) for i, parts in enumerate(LINKS)]), orphans_path)
    finally:
        missing.unpersist()
    broken = spark.read.parquet(orphans_path).groupBy(*LINK_COLUMNS).agg(F.count("*").alias("_orphans"))
    orphan_rows = F.coalesce("_orphans", F.lit(0))
    return (
        reduce(DataFrame.unionByName, [filled(*parts) for parts in LINKS])
        .join(broken, LINK_COLUMNS, "left")
        .select(
            *LINK_COLUMNS,
            (F.col("_filled") - orphan_rows).alias("linked_rows"),
            (F.col("_rows") - F.col("_filled")).alias("null_rows"),
            orphan_rows.alias("orphan_rows"),
        )
    )
