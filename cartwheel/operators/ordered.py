"""Running values over keys of any size.

A window needs all rows of its key in one task. Here rows are dealt out by ranges
of (key, order) instead, so a key with a large share of all rows spans many
tasks. Windows then run within each (key, part), and a table with one row per
(key, part) carries values from part to part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PART = "_part"


def deal_in_order(rows: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """``rows`` with their range in ``_part``; ranges follow ``keys`` and then ``order``.

    The rows are checkpointed, because a range must stay the same in every later
    pass over them, also after an executor is lost.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        rows.repartitionByRange(parts, *[F.col(k) for k in keys], *order)
        .withColumn(PART, F.spark_partition_id())
        .checkpoint()
    )


def last_before(dealt: DataFrame, keys: list[str], order: list[Column], values: dict[str, str]) -> DataFrame:
    """Add to each row the last value that is not NULL in the rows before it with the same ``keys``.

    ``dealt`` comes from ``deal_in_order`` with the same keys and order, and
    ``values`` maps new columns to those they look back on. As ranges follow the keys, only
    the last key of a range goes on in the next one. So what ranges hand over is one row
    each, whose number is that of the ranges and does not grow with the data.
    """
    by_range = Window.partitionBy(*keys, PART).orderBy(*order)
    earlier = by_range.rowsBetween(Window.unboundedPreceding, -1)
    so_far = by_range.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    place = F.struct(*keys, F.row_number().over(by_range).alias("_row"))
    newest = F.struct(*[F.last(F.col(source), ignorenulls=True).over(so_far).alias(name) for name, source in values.items()])
    ends = (
        dealt.select(PART, place.alias("_place"), newest.alias("_newest"))
        .groupBy(PART)
        .agg(F.max_by("_newest", "_place").alias("_newest"), F.max("_place").alias("_place"))
        .select(PART, *[F.col(f"_place.{key}").alias(key) for key in keys], "_newest")
    )
    over_ranges = Window.partitionBy(*keys).orderBy(PART)
    handed_on = ends.select(
        (F.col(PART) + 1).alias(PART),
        *keys,
        *[F.last(f"_newest.{name}", ignorenulls=True).over(over_ranges).alias(f"_{name}") for name in values],
    )
    within = dealt.select("*", *[F.last(F.col(source), ignorenulls=True).over(earlier).alias(name) for name, source in values.items()])
    return within.join(F.broadcast(handed_on), [*keys, PART], "left").select(
        *dealt.columns, *[F.coalesce(name, f"_{name}").alias(name) for name in values]
    )
