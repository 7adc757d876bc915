"""The daily product snapshot: backfill of a day range and keyed upsert of a batch."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from cartwheel.operators import marts
from cartwheel.plans.layout import DIM_PRODUCT_SCHEMA, SNAPSHOT_KEYS, SNAPSHOT_PARTITION
from cartwheel.sources.store import read_table, upsert_partitioned


def upsert_snapshot(spark: SparkSession, batch: DataFrame, snapshot_path: str) -> DataFrame:
    """Upsert a snapshot batch by (product_id, date_key) and return the stored table.

    Rows of the batch replace stored rows with the same key; all batch rows
    are kept, repeated keys included (a product sold at two prices). Only the
    days present in the batch are rewritten, so repeating an upsert changes
    nothing and an empty batch touches nothing.
    """
    upsert_partitioned(spark, batch, snapshot_path, SNAPSHOT_KEYS, SNAPSHOT_PARTITION, DIM_PRODUCT_SCHEMA)
    return read_table(spark, snapshot_path, DIM_PRODUCT_SCHEMA)


def backfill_snapshot(
    spark: SparkSession,
    products: DataFrame,
    items: DataFrame,
    orders: DataFrame,
    snapshot_path: str,
    start: dt.date,
    end: dt.date,
) -> DataFrame:
    """Compute the snapshot of every day from ``start`` to ``end`` in one job and
    upsert it with one write.

    The sales of the whole range are scanned once, instead of once per day, and
    the range's days are replaced by key while other days are kept. A rerun
    gives the same table; an empty range writes nothing.
    """
    batch = marts.dim_product_range(products, items, orders, start, end)
    return upsert_snapshot(spark, batch, snapshot_path)
