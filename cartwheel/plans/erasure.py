"""Erase the personal data of users who ask for it, from all raw tables that name users.

A user's rows stay, under a new id, so counts, sums and distinct users stay as they were.
The new id is a keyed hash of the old one. Its key is drawn anew for each run and lives in
memory only, so afterwards nobody can work out which id a user had.
"""

from __future__ import annotations

import secrets
import uuid
from functools import reduce
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.sources.ingest import clustered
from cartwheel.sources.raw import read_raw, table_path
from cartwheel.sources.store import publish_version, read_version

#: Tables that name users, with the columns that hold personal data.
PERSONAL_COLUMNS = {
    "login_events": ["ip_address"],
    "signup_events": ["email", "first_name", "last_name", "address", "postal_code"],
    "session_events": [],
    "shop_orders": [],
}
#: New ids start like this; shop ids are digits only.
ERASED = "erased-"

_MAC_ADDRESS = r'"mac_address"\s*:\s*(?:"(?:[^"\\]|\\.)*+"|[^\s,{}\[\]"]++)'


def without_mac_address(payload: Column) -> Column:
    """A login payload without its key ``mac_address``; the rest of the text stays as it is.

    Quotes within JSON strings are escaped, so the pattern only fits a key.
    """
    followed = F.regexp_replace(payload, _MAC_ADDRESS + r"\s*,\s*", "")
    return F.regexp_replace(followed, r"(?:\s*,)?\s*" + _MAC_ADDRESS, "")


def new_user_ids(requests: DataFrame) -> DataFrame:
    """``user_id`` and ``new_id`` of each user in ``requests``; ids that are new ones already are left out.

    The key travels inside the function, not as a literal, so no plan or log shows it.
    A task that runs again gives the same ids.
    """
    key = secrets.token_bytes(32)

    def renamed(ids: pa.Array) -> pa.Array:
        hashed = (blake2b(x.encode(), key=key, digest_size=16).hexdigest() for x in ids.to_pylist())
        return pa.array([ERASED + x for x in hashed], type=pa.string())

    users = requests.where(~F.col("user_id").startswith(ERASED)).select("user_id").distinct()
    return users.select("user_id", F.arrow_udf(renamed, "string")("user_id").alias("new_id"))


def erase(rows: DataFrame, table: str, new_ids: DataFrame) -> DataFrame:
    """Rows of one table, those of the users in ``new_ids`` under their new id and without personal data."""
    joined = rows.join(new_ids, "user_id", "left")
    asked = F.col("new_id").isNotNull()
    changes = {c: F.when(~asked, F.col(c)) for c in PERSONAL_COLUMNS[table]}
    changes["user_id"] = F.coalesce("new_id", "user_id")
    if table == "login_events":
        changes["parameters"] = F.when(asked, without_mac_address(F.col("parameters"))).otherwise(F.col("parameters"))
    return joined.select([changes.get(c, F.col(c)).alias(c) for c in rows.columns])


def stored_tables(spark: SparkSession, path: str) -> str | None:
    """Folder of the tables that the last whole run stored below ``path``; none before the first."""
    try:
        return f"{path.rstrip('/')}/{read_version(spark, f'{path}/current', 'folder string').first().folder}"
    except FileNotFoundError:
        return None


def erase_users(spark: SparkSession, tables_dir: str, requests: DataFrame, path: str) -> bool:
    """Store the four tables below ``path`` without the personal data of the users in ``requests``.

    The first run reads the tables from ``tables_dir``, later ones those stored by the
    last run. All four are written to a new folder, and readers move to it only once it is
    complete. So a run that breaks off changes nothing, and a user's new id is the same
    in all tables. If no row belongs to a user in ``requests``, nothing is written and the
    result is False. A NULL ``user_id`` is nobody's.

    ``tables_dir`` and folders of earlier runs still hold what they held. Delete them
    once no reader needs them: only then is the data gone.
    """
    stored = stored_tables(spark, path)
    tables = {name: read_raw(spark, stored or tables_dir, name) for name in PERSONAL_COLUMNS}
    if stored:
        users = reduce(DataFrame.unionByName, [t.select("user_id") for t in tables.values()])
        if users.join(requests.select("user_id"), "user_id", "left_semi").where(~F.col("user_id").startswith(ERASED)).isEmpty():
            return False
    folder, new_ids = f"tables-{uuid.uuid4().hex}", new_user_ids(requests)
    for name, rows in tables.items():
        clustered(erase(rows, name, new_ids), name).write.parquet(table_path(f"{path.rstrip('/')}/{folder}", name))
    publish_version(spark, spark.createDataFrame([(folder,)], "folder string"), f"{path}/current")
    return True


def erasure_report(spark: SparkSession, path: str) -> DataFrame:
    """Rows, rows of users who asked for erasure, and distinct users of each stored table."""
    folder = stored_tables(spark, path)
    return reduce(
        DataFrame.unionByName,
        [
            read_raw(spark, folder, name)
            .groupBy("user_id")
            .agg(F.count("*").alias("n"))
            .agg(
                F.lit(name).alias("table_name"),
                F.coalesce(F.sum("n"), F.lit(0)).alias("row_count"),
                F.coalesce(F.sum(F.when(F.col("user_id").startswith(ERASED), F.col("n"))), F.lit(0)).alias("erased_rows"),
                F.count("user_id").alias("user_count"),
            )
            for name in PERSONAL_COLUMNS
        ],
    )
