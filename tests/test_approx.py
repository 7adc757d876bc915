"""Sketched distinct counts against exact counts."""

from pyspark.sql import functions as F

from cartwheel import jobs
from cartwheel.sources.raw import read_raw


def test_daily_active_users_within_bounds(spark, sf001):
    approx = {r.event_date: (r.events, r.approx_users) for r in jobs.approx_daily_active_users(spark, sf001).collect()}
    exact = {
        r.event_date: (r.events, r.users)
        for r in read_raw(spark, sf001, "login_events")
        .where(F.col("timestamp").isNotNull())
        .groupBy(F.to_date("timestamp").alias("event_date"))
        .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users"))
        .collect()
    }
    assert set(approx) == set(exact)
    for day, (events, users) in exact.items():
        got_events, got_users = approx[day]
        assert got_events == events
        if users <= 100:
            assert got_users == users, day
        else:
            assert abs(got_users - users) <= 0.05 * users, day


def test_login_summary_within_two_percent(spark, sf001):
    approx = jobs.approx_login_summary(spark, sf001).first()
    exact = jobs.login_summary(spark, sf001).first()
    assert (approx.total_events, approx.first_date, approx.last_date) == (exact.total_events, exact.first_date, exact.last_date)
    assert abs(approx.approx_users - exact.unique_users) <= 0.02 * exact.unique_users
