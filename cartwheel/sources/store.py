"""Table storage: typed appends, full and versioned replacement, keyed upserts.

Tables are plain Parquet folders. A keyed upsert rewrites only the partitions
its batch touches, through dynamic partition overwrite, so a day's snapshot can
be replaced without rewriting the history around it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast a batch to a declared schema; absent optional columns become NULL."""
    present = set(df.columns)
    return df.select(
        [
            (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet table has been written at ``path``."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a stored table with its declared schema."""
    return spark.read.schema(schema).parquet(path)


def ensure_table(spark: SparkSession, path: str, schema: StructType, partition_by: str | None = None) -> None:
    """Create an empty table with ``schema`` at ``path`` if none exists yet."""
    if table_exists(spark, path):
        return
    writer = spark.createDataFrame([], schema).write.mode("append")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


def load_mode(target: DataFrame) -> str:
    """``initial`` when the target holds no rows yet, else ``incremental`` (reads at most one row)."""
    return "initial" if target.isEmpty() else "incremental"


def append_table(df: DataFrame, path: str, schema: StructType, partition_by: str | None = None) -> None:
    """Append a batch cast to ``schema``; existing rows are never rewritten."""
    writer = conform(df, schema).write.mode("append")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


def replace_table(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Replace a table in full."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


def _overwrite_partitions(df: DataFrame, path: str, partition_col: str) -> None:
    """Replace exactly the partitions present in ``df``; large ones are written by several tasks."""
    (
        df.hint("rebalance", partition_col)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )


def upsert_partitioned(
    spark: SparkSession,
    batch: DataFrame,
    path: str,
    keys: list[str],
    partition_col: str,
    schema: StructType,
) -> None:
    """Replace target rows whose key is in ``batch`` and keep every other row.

    Only partitions that the batch touches are read and rewritten. Within them
    the old rows whose key appears in the batch are dropped (``left_anti``,
    NULL key parts matching NULL) and
    all batch rows are added, repeated keys included. Dynamic partition
    overwrite writes the new files to a staging folder and swaps the touched
    partitions in only when the whole job commits, so the old files it reads
    stay in place while any task, or a retry after a lost executor, still
    needs them. Rows are clustered by partition first and large partitions are
    split, so files are few but no task writes a whole large partition. The batch
    is computed once. An empty batch touches no partition and changes nothing.
    """
    batch = conform(batch, schema).checkpoint()
    if not table_exists(spark, path):
        _overwrite_partitions(batch, path, partition_col)
        return
    target = read_table(spark, path, schema)
    touched = batch.select(partition_col).distinct()
    replaced = batch.select([F.col(k).alias(f"_new_{k}") for k in keys]).distinct()
    same_key = None
    for k in keys:
        match = F.col(k).eqNullSafe(F.col(f"_new_{k}"))
        same_key = match if same_key is None else same_key & match
    kept = target.join(touched, partition_col, "left_semi").join(replaced, same_key, "left_anti")
    _overwrite_partitions(kept.unionByName(batch), path, partition_col)


def _complete_versions(spark: SparkSession, path: str) -> list[str]:
    """Names of the versions below ``path`` whose write has finished, oldest first."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    done = fs.globStatus(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root, "v*/_SUCCESS"))
    return sorted(status.getPath().getParent().getName() for status in done or [])


def publish_version(spark: SparkSession, df: DataFrame, path: str) -> str:
    """Replace a table by writing a new version of it beside the old ones; returns its folder.

    Spark marks a folder with ``_SUCCESS`` once all of its files are in place, and
    readers take the newest marked version. So they find a whole version at any
    time, and one whose write broke off is never read. Old versions stay for
    readers that still use them; a retention job may delete them.
    """
    versions = _complete_versions(spark, path)
    number = int(versions[-1][1:].split("-")[0]) + 1 if versions else 1
    folder = f"{path.rstrip('/')}/v{number:010d}-{uuid.uuid4().hex}"
    df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").parquet(folder)
    return folder


def read_version(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The newest whole version of a table written by ``publish_version``."""
    versions = _complete_versions(spark, path)
    if not versions:
        raise FileNotFoundError(f"no complete version of a table at {path}")
    return read_table(spark, f"{path.rstrip('/')}/{versions[-1]}", schema)


def _change_schema(schema: StructType) -> StructType:
    return StructType(schema.fields + [StructField("batch", LongType())])


def write_changes(batch: DataFrame, batch_id: int, path: str, schema: StructType) -> None:
    """Keep the changed rows of one micro-batch in a folder of its own.

    Nothing written earlier is touched, so a batch costs what it changes, however
    large the table is. A replayed batch replaces its own folder.
    """
    replace_table(conform(batch, schema), f"{path.rstrip('/')}/changes/batch={batch_id}")


def _newest_changes(spark: SparkSession, path: str, keys: list[str], schema: StructType) -> DataFrame:
    """The last written row of each key, with its ``batch``."""
    base, changes, full = f"{path.rstrip('/')}/base", f"{path.rstrip('/')}/changes", _change_schema(schema)
    rows = read_table(spark, changes, full) if table_exists(spark, changes) else spark.createDataFrame([], full)
    if table_exists(spark, base):
        merged = read_version(spark, base, full)
        rows = merged.unionByName(rows.where(F.col("batch") > F.coalesce(merged.agg(F.max("batch")).scalar(), F.lit(-1))))
    newest = Window.partitionBy(*keys).orderBy(F.col("batch").desc())
    return rows.withColumn("_rank", F.row_number().over(newest)).where(F.col("_rank") == 1).drop("_rank")


def read_changes(spark: SparkSession, path: str, keys: list[str], schema: StructType) -> DataFrame:
    """The current rows of a table kept by ``write_changes``: the newest of each key."""
    return _newest_changes(spark, path, keys, schema).select(*schema.fieldNames())


def compact_changes(spark: SparkSession, path: str, keys: list[str], schema: StructType) -> None:
    """Merge all batches so far into one base, after which readers skip their folders.

    Run it from time to time, so that reads stay fast. It may run beside the stream.
    """
    publish_version(spark, _newest_changes(spark, path, keys, schema), f"{path.rstrip('/')}/base")
