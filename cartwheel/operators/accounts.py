"""Accounts that belong together because they share devices or email addresses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.payloads import with_payload
from cartwheel.operators.components import connected_components
from cartwheel.schemas import LOGIN_PAYLOAD


def _shared(kind: str, value: str) -> Column:
    """A value that accounts can share, marked with its kind; NULL if it is missing or empty."""
    plain = F.lower(F.trim(value))
    return F.when(plain != "", F.concat(F.lit(f"{kind} "), plain)).alias("key")


def linked_accounts(logins: DataFrame, signups: DataFrame) -> DataFrame:
    """Every account with the smallest account of its group and the size of the group.

    Accounts are linked by the device of a successful login and by their email
    address. Each user of a device is linked to its smallest user only, so a device
    with a million users makes a million links and no pairs. Groups are then found as connected
    components, in a number of rounds that grows with the logarithm of the longest chain.
    """
    successful = logins.where((F.col("status") == "success") & F.col("user_id").isNotNull())
    devices = with_payload(successful, LOGIN_PAYLOAD, ["mac_address"]).select("user_id", _shared("device", "payload.mac_address"))
    emails = signups.where(F.col("user_id").isNotNull()).select("user_id", _shared("email", "email"))
    # Missing keys are dropped by their count: a filter on the key would parse every payload twice.
    uses = devices.unionByName(emails).groupBy("key", "user_id").agg(F.count("key").alias("uses")).where(F.col("uses") > 0)
    smallest = uses.groupBy("key").agg(F.min("user_id").alias("b"))
    links = uses.join(smallest, "key").select(F.col("user_id").alias("a"), "b")
    roots = connected_components(links).select(F.col("node").alias("user_id"), "root")

    accounts = logins.select("user_id").unionByName(signups.select("user_id")).where(F.col("user_id").isNotNull()).distinct()
    grouped = accounts.join(roots, "user_id", "left").select("user_id", F.coalesce("root", "user_id").alias("group_id"))
    sizes = grouped.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return grouped.join(sizes, "group_id").select("user_id", "group_id", "group_size")
