"""Dense surrogate keys and key checks.

A plain ``row_number()`` over the whole table runs in one task. Here the batch
is range-partitioned by the requested order instead; each row gets its place
within its partition from ``monotonically_increasing_id`` and each partition an
offset from the running count of the partitions before it. The offsets table
has one row per partition, a proven bound, so broadcasting it is safe.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartwheel.sources.store import append_table, ensure_table, read_table


def assign_ids(df: DataFrame, order_by: list[Column], start: int = 0, id_col: str = "new_id") -> DataFrame:
    """Give rows ids ``start + 1 ... start + n`` in ``order_by`` order, with no gaps.

    Fully equal rows take consecutive ids in an unspecified order. The sorted
    batch is checkpointed so that counting and numbering see the same rows even
    if an executor is lost between the two passes.
    """
    ordered = (
        df.orderBy(*order_by)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mono", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        ordered.groupBy("_part")
        .agg(F.count(F.lit(1)).alias("_rows"), F.min("_mono").alias("_first"))
        .withColumn("_offset", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
        .select("_part", "_first", "_offset")
    )
    numbered = ordered.join(F.broadcast(offsets), "_part").withColumn(
        id_col, (F.lit(start) + F.col("_offset") + (F.col("_mono") - F.col("_first")) + 1).cast("long")
    )
    return numbered.select(id_col, *df.columns)


def max_key(spark: SparkSession, df: DataFrame, key: str) -> int:
    """Largest value of an integer key, or 0 for an empty table."""
    value = df.agg(F.max(key)).first()[0]
    return int(value) if value is not None else 0


def append_with_ids(
    spark: SparkSession,
    batch: DataFrame,
    path: str,
    schema: StructType,
    order_by: list[Column] | None = None,
    start: int | None = None,
    defaults: dict[str, Column] | None = None,
    first_id: int = 1,
) -> DataFrame:
    """Append ``batch`` to the table at ``path``, continuing its integer key.

    The key is the first column of ``schema``. New keys run from the largest
    existing key + 1 with no gaps; every other batch column is cast to the
    declared type, and missing optional columns are NULL. The target is created
    if absent. ``defaults`` fills absent or NULL columns (for example a
    creation time set to the run's ``as_of``). Returns the appended rows, read
    back from the table by key, so
    the result is exactly what was stored and carries no lineage. A caller that
    already knows the largest key passes it as ``start`` to skip reading it. No new
    key is below ``first_id``.
    One writer at a time is assumed, as with any table without a transaction
    log.
    """
    key = schema.fieldNames()[0]
    ensure_table(spark, path, schema)
    if start is None:
        start = max_key(spark, read_table(spark, path, schema).select(key), key)
    start = max(start, first_id - 1)
    payload = [f.name for f in schema.fields[1:]]
    present = set(batch.columns)
    defaults = defaults or {}

    def value(name: str) -> Column:
        given = F.col(name) if name in present else F.lit(None)
        return F.coalesce(given, defaults[name]) if name in defaults else given

    typed = batch.select([value(f.name).cast(f.dataType).alias(f.name) for f in schema.fields[1:]])
    if order_by is None:
        order_by = [F.col(c).asc_nulls_first() for c in payload]
    stored = read_table(spark, path, schema)
    if typed.isEmpty():
        return stored.where(F.lit(False))
    numbered = assign_ids(typed, order_by, start=start, id_col=key)
    added = numbered.count()
    append_table(numbered, path, schema)
    return read_table(spark, path, schema).where(F.col(key).between(start + 1, start + added))


def key_violations(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key values that occur more than once or have a NULL part, with their counts.

    ``groupBy`` treats NULL parts as equal, so rows with the same NULL-bearing
    key are reported together. Partial aggregation runs before the shuffle, so
    a hot key costs one row per map task.
    """
    has_null = F.lit(False)
    for k in keys:
        has_null = has_null | F.col(k).isNull()
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("occurrences"), F.max(has_null.cast("int")).alias("_null"))
        .where((F.col("occurrences") > 1) | (F.col("_null") == 1))
        .select(*keys, "occurrences")
    )
