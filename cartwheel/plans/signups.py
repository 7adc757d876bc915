"""The signup job: add a signup row for every user who logs in without one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators.users import infer_signup_rows
from cartwheel.schemas import SIGNUP_EVENTS
from cartwheel.sources.ids import append_with_ids
from cartwheel.sources.store import ensure_table, read_table


def infer_signups(
    spark: SparkSession, logins: DataFrame, signups_path: str, lead_minutes: int = 30, first_id: int = 1
) -> DataFrame:
    """Append inferred signups to the table at ``signups_path`` and return them.

    Each user with logins but no signup (exact id match; a NULL id is one
    user) gets a row dated ``lead_minutes`` before the first login, personal
    fields NULL, with ids after the largest existing one. A second run finds
    every such user already signed up and appends nothing.
    """
    ensure_table(spark, signups_path, SIGNUP_EVENTS)
    existing = read_table(spark, signups_path, SIGNUP_EVENTS)
    rows = infer_signup_rows(logins, existing, lead_minutes).select(
        "user_id", F.col("signup_timestamp").alias("timestamp")
    )
    appended = append_with_ids(
        spark,
        rows,
        signups_path,
        SIGNUP_EVENTS,
        order_by=[F.col("timestamp").asc_nulls_first(), F.col("user_id")],
        first_id=first_id,
    )
    return appended.select("user_id", F.col("timestamp").alias("signup_timestamp"))
