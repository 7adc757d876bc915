"""Folder layout of a warehouse: raw tables, quarantine and marts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.types import DateType, StringType, StructField, StructType

from cartwheel.schemas import MONEY, RAW_TABLES
from cartwheel.sources.store import ensure_table

DIM_PRODUCT_SCHEMA = StructType(
    [
        StructField("product_id", StringType()),
        StructField("product_category", StringType()),
        StructField("product_brand", StringType()),
        StructField("product_name", StringType()),
        StructField("product_price", MONEY),
        StructField("date_key", DateType()),
    ]
)

# Key of the product snapshot, and its partition column.
SNAPSHOT_KEYS = ["product_id", "date_key"]
SNAPSHOT_PARTITION = "date_key"


@dataclass(frozen=True)
class Warehouse:
    """A warehouse rooted at ``root``.

    Raw tables live in ``raw/<table>.parquet``, so ``raw_dir()`` can be read like
    any folder of raw tables; rejected rows in ``quarantine/<table>``, rows
    that jobs added to raw tables in ``appended/<table>`` and
    models in ``marts/<model>``.
    """

    root: str

    def raw(self, table: str) -> str:
        return f"{self.raw_dir()}/{table}.parquet"

    def raw_dir(self) -> str:
        return f"{self.root.rstrip('/')}/raw"

    def quarantine(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/quarantine/{table}"

    def appended(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/appended/{table}"

    def mart(self, model: str) -> str:
        return f"{self.root.rstrip('/')}/marts/{model}"


def ensure_raw_tables(spark: SparkSession, warehouse: Warehouse) -> None:
    """Create every raw table, empty and typed, where it does not exist yet."""
    for table, schema in RAW_TABLES.items():
        ensure_table(spark, warehouse.raw(table), schema)
