import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from cartwheel.functions.timefn import round_to_second, whole_days_between
from cartwheel.operators import marts, staging


def test_round_to_second_halves_up_and_keeps_the_date(spark):
    logins = spark.createDataFrame(
        [(1, dt.datetime(2025, 3, 1, 23, 59, 59, 500000)), (2, dt.datetime(2025, 3, 1, 10, 0, 0, 499999)), (3, None)],
        "event_id long, timestamp timestamp_ntz",
    ).selectExpr("*", "null user_id", "null session_id", "null status", "null ip_address", "null parameters")
    rows = {r.event_id: r for r in staging.stg_login_events(logins, dt.datetime(2025, 12, 1, 0, 0, 0, 700000)).collect()}
    assert rows[1].event_date == dt.date(2025, 3, 1)
    assert rows[1].event_hour == 23
    assert rows[1].event_timestamp == dt.datetime(2025, 3, 2)
    assert rows[2].event_timestamp == dt.datetime(2025, 3, 1, 10)
    assert rows[3].event_date is None and rows[3].event_timestamp is None
    assert rows[1].load_timestamp == dt.datetime(2025, 12, 1, 0, 0, 1)


def test_full_name_is_null_when_a_part_is_null(spark):
    signups = spark.createDataFrame(
        [(1, "Ana", None), (2, "Ana", "Núñez")], "signup_id long, first_name string, last_name string"
    ).selectExpr(
        "*", "null user_id", "cast(null as timestamp_ntz) timestamp", "null email", "null address", "null city",
        "null state", "null postal_code", "null country", "null signup_method",
    )
    rows = {r.signup_id: r.full_name for r in staging.stg_signup_events(signups, dt.datetime(2025, 12, 1)).collect()}
    assert rows == {1: None, 2: "Ana Núñez"}


def test_whole_days_round_down(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2025, 10, 8, 13), dt.datetime(2025, 10, 10, 12))], "a timestamp_ntz, b timestamp_ntz"
    )
    assert df.select(whole_days_between(F.col("a"), F.col("b"))).first()[0] == 1


def test_round_to_second_ignores_session_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(dt.datetime(2025, 3, 9, 2, 30, 0, 600000),)], "ts timestamp_ntz")
        assert df.select(round_to_second(F.col("ts"))).first()[0] == dt.datetime(2025, 3, 9, 2, 30, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_calendar(spark):
    cal = marts.dim_date(spark)
    assert cal.count() == 2190
    assert cal.where("is_weekend").count() == 626
    rows = {r.date: r for r in cal.where("date in ('2025-01-05', '2025-12-29', '2027-01-01')").collect()}
    sunday, monday, friday = rows[dt.date(2025, 1, 5)], rows[dt.date(2025, 12, 29)], rows[dt.date(2027, 1, 1)]
    assert (sunday.date_key, sunday.day_of_week, sunday.week_of_year, sunday.day_name, sunday.is_weekend) == (
        20250105, 0, 1, "Sunday   ", True)
    assert (monday.day_of_week, monday.week_of_year, monday.day_name) == (1, 1, "Monday   ")
    assert (friday.day_of_week, friday.week_of_year, friday.day_name, friday.is_weekend) == (5, 53, "Friday   ", False)
    assert cal.agg(F.max("date")).first()[0] == dt.date(2030, 12, 30)
    assert marts.dim_date(spark, "2025-02-01", "2025-01-01").count() == 0


def test_cents_tolerates_bad_text(spark):
    from cartwheel.functions.money import cents

    df = spark.createDataFrame([("2.675",), ("abc",), ("1e2",), ("123456789012",), (None,)], "t string")
    assert [r[0] for r in df.select(cents(F.col("t"))).collect()] == [
        Decimal("2.68"), None, Decimal("100.00"), None, None
    ]
