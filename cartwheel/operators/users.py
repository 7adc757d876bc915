"""Users and logins: known users, users without a signup, payload details, session selection."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.payloads import with_payload
from cartwheel.functions.timefn import as_timestamp
from cartwheel.schemas import LOGIN_PAYLOAD
from cartwheel.sources.store import load_mode

LOGIN_DETAIL_FIELDS = [
    "device_type",
    "os",
    "mac_address",
    "login_method",
    "country",
    "city",
    "browser",
    "app_version",
    "failure_reason",
]


def known_users(logins: DataFrame) -> DataFrame:
    """Distinct user ids of login attempts, compared exactly; NULL is one value."""
    return logins.select("user_id").distinct()


def first_login(logins: DataFrame) -> DataFrame:
    """Earliest attempt time per user (failed attempts count)."""
    return logins.groupBy("user_id").agg(F.min("timestamp").alias("first_login"))


def users_without_signup(logins: DataFrame, signups: DataFrame) -> DataFrame:
    """Users with login attempts but no signup row, with their first login time.

    Logins are aggregated to one row per user before the anti join, so the
    join moves one row per user instead of one per attempt. A NULL user id
    matches no signup and therefore forms its own row.
    """
    return first_login(logins).join(signups.select("user_id").distinct(), "user_id", "left_anti")


def login_details(logins: DataFrame) -> DataFrame:
    """All nine login payload keys as text columns, values kept as written."""
    return with_payload(logins, LOGIN_PAYLOAD).select(
        "event_id",
        "user_id",
        "status",
        *[F.col(f"payload.{name}") for name in LOGIN_DETAIL_FIELDS],
    )


def sessions_to_load(
    logins: DataFrame,
    session_events: DataFrame,
    day: dt.date,
    skip_loaded: bool = False,
) -> DataFrame:
    """Successful logins whose sessions a clickstream load must cover.

    With no clickstream loaded yet the load is initial and takes every
    successful login; otherwise only those of ``day``, filtered on the raw time
    so the day reaches the scan. ``skip_loaded`` drops sessions that already
    have events. The mode is decided with one ``isEmpty`` probe, which reads at
    most one row.
    """
    initial = load_mode(session_events.select("event_id")) == "initial"
    chosen = logins.where(F.col("status") == F.lit("success"))
    if not initial:
        lo, hi = as_timestamp(day), as_timestamp(day + dt.timedelta(days=1))
        chosen = chosen.where((F.col("timestamp") >= lo) & (F.col("timestamp") < hi))
    if skip_loaded:
        loaded = session_events.select("session_id").where(F.col("session_id").isNotNull()).distinct()
        chosen = chosen.join(loaded, "session_id", "left_anti")
    return chosen.select(
        "session_id",
        "user_id",
        "timestamp",
        F.lit("initial" if initial else "incremental").alias("load_mode"),
    )


def infer_signup_rows(logins: DataFrame, signups: DataFrame, lead_minutes: int = 30) -> DataFrame:
    """Signup rows for users who log in without one, dated before their first login.

    Every personal field stays NULL; only the user id and the time are known.
    Users with a NULL id are one user, who has signed up if such a row is there.
    """
    personal = [c for c in signups.columns if c not in ("signup_id", "user_id", "timestamp")]
    inferred = signups.where(F.coalesce("user_id", *[F.col(c).cast("string") for c in personal]).isNull())
    unnamed = inferred.select(F.lit(True).alias("_unnamed")).limit(1)
    lead = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(lead_minutes))
    missing = users_without_signup(logins, signups)
    missing = missing.join(unnamed, F.col("user_id").isNull(), "left_anti")
    return missing.select(
        "user_id", (F.col("first_login") - lead).alias("signup_timestamp")
    )
