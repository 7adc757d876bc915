"""Results must not depend on shuffle partitioning or on the session time zone."""

import pytest

from cartwheel import jobs

QUERIES = ["dim_user", "cart_state", "status_transitions", "search_result_counts", "stg_login_events", "order_ageing"]


def _rows(df):
    return sorted(map(repr, df.collect()))


@pytest.mark.parametrize("name", QUERIES)
def test_same_rows_under_other_partitioning_and_zone(spark, odd_dir, name):
    base = _rows(getattr(jobs, name)(spark, odd_dir))
    zone = spark.conf.get("spark.sql.session.timeZone")
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        assert _rows(getattr(jobs, name)(spark, odd_dir)) == base
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
