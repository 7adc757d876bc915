"""Scans of the raw shop tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel.schemas import RAW_TABLES

RAW_TABLE_NAMES: tuple[str, ...] = tuple(RAW_TABLES)


def table_path(tables_dir: str, name: str) -> str:
    """Location of one raw table: ``<tables_dir>/<name>.parquet``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one raw table with its declared schema (never inferred).

    Filters and column selections applied later reach the Parquet scan, so a
    query reading two columns of a wide table reads only those two.
    """
    schema = RAW_TABLES[name]
    return spark.read.schema(schema).parquet(table_path(tables_dir, name))


def read_raw_tables(
    spark: SparkSession, tables_dir: str, names: tuple[str, ...] = RAW_TABLE_NAMES
) -> dict[str, DataFrame]:
    """Scan several raw tables at once; a missing file raises immediately."""
    return {name: read_raw(spark, tables_dir, name) for name in names}
