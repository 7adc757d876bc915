"""Keeps the stored user dimension up to date from batches of new raw rows.

Each batch leaves what later ones need: its signups, its login attempts per user and
day, and the first and last purchase of each user. These parts merge in any order,
so late rows and logins that arrive before their signup find their place, and no
raw row is read twice. A log names the merged batches and the folders that hold their
parts. It is replaced as a whole after everything else is stored: a run that breaks
off leaves the log as it was, and running it again starts the batch afresh.

    <path>/parts/<id>/{signups,login_days,purchases}
    <path>/log          versions of (batch, folder)
    <path>/dim_user     versions of the dimension
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cartwheel.operators.marts import login_stats, signup_rows, user_dimension, user_login_days, user_purchase_stats
from cartwheel.sources.store import publish_version, read_version, table_exists

LOG = StructType([StructField("batch", StringType()), StructField("folder", StringType())])
PARTS = {
    "signups": "user_id string, signup_date date, signup_method string, country string, state string, city string",
    "login_days": "user_id string, event_date date, attempts long",
    "purchases": "user_id string, first_purchase_date date, last_purchase_date date",
}


def merged_batches(spark: SparkSession, path: str) -> dict[str, str]:
    """Names of the batches merged so far, each with the folder of its parts."""
    log = f"{path}/log"
    return dict(map(tuple, read_version(spark, log, LOG).collect())) if table_exists(spark, log) else {}


def merge_batch(
    spark: SparkSession,
    path: str,
    batch: str,
    signups: DataFrame,
    logins: DataFrame,
    orders: DataFrame,
    as_of: dt.datetime,
) -> bool:
    """Merge one batch of raw rows and store the dimension at ``as_of``; False if ``batch`` is merged already."""
    merged = merged_batches(spark, path)
    if batch in merged:
        return False
    folder = f"{path}/parts/{uuid.uuid4().hex}"
    known = F.col("user_id").isNotNull()
    signup_rows(signups).write.parquet(f"{folder}/signups")
    user_login_days(logins.where(known)).write.parquet(f"{folder}/login_days")
    user_purchase_stats(orders.where(known)).drop("total_orders").write.parquet(f"{folder}/purchases")
    _publish(spark, path, merged | {batch: folder}, as_of)
    return True


def compact_parts(spark: SparkSession, path: str, as_of: dt.datetime) -> None:
    """Put the parts of all merged batches together, so that later merges read one folder."""
    merged = merged_batches(spark, path)
    folder = f"{path}/parts/{uuid.uuid4().hex}"
    for name, part in _merged_parts(spark, set(merged.values())).items():
        part.write.parquet(f"{folder}/{name}")
    _publish(spark, path, dict.fromkeys(merged, folder), as_of)


def _merged_parts(spark: SparkSession, folders: set[str]) -> dict[str, DataFrame]:
    parts = {name: spark.read.schema(schema).parquet(*[f"{f}/{name}" for f in sorted(folders)]) for name, schema in PARTS.items()}
    first, last = F.min("first_purchase_date"), F.max("last_purchase_date")
    return {
        "signups": parts["signups"],
        "login_days": parts["login_days"].groupBy("user_id", "event_date").agg(F.sum("attempts").alias("attempts")),
        "purchases": parts["purchases"].groupBy("user_id").agg(first.alias("first_purchase_date"), last.alias("last_purchase_date")),
    }


def _dimension(spark: SparkSession, folders: set[str], as_of: dt.datetime) -> DataFrame:
    parts = _merged_parts(spark, folders)
    return user_dimension(parts["signups"], login_stats(parts["login_days"]), parts["purchases"], as_of)


def _publish(spark: SparkSession, path: str, merged: dict[str, str], as_of: dt.datetime) -> None:
    publish_version(spark, _dimension(spark, set(merged.values()), as_of), f"{path}/dim_user")
    publish_version(spark, spark.createDataFrame(sorted(merged.items()), LOG), f"{path}/log")


def stored_users(spark: SparkSession, path: str) -> DataFrame:
    """The dimension as the last merge stored it."""
    folders = set(merged_batches(spark, path).values())
    return read_version(spark, f"{path}/dim_user", _dimension(spark, folders, dt.datetime.min).schema)
