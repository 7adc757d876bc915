"""JSON payload rules: repeated keys, JSON nulls, missing keys, text that is not JSON."""

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from cartwheel.functions.money import line_amount
from cartwheel.functions.payloads import is_json, parse_payload
from cartwheel.operators import reports, users

LOGINS = "event_id long, timestamp timestamp_ntz, user_id string, session_id string, status string, ip_address string, parameters string"


def test_login_details_follow_payload_rules(spark):
    # Made-up payloads for the test, including a repeated key and broken text.
    rows = [
        (1, '{"os": "ios", "os": "android", "country": " us ", "device_type": "broswer"}'),
        (2, '{"city": null, "browser": "Firefox", "app_version": "1.0"}'),
        (3, "not json at all"),
        (4, None),
        (5, '{  "failure_reason" :"network_error","City":"Köln"}'),
    ]
    df = spark.createDataFrame([(i, dt.datetime(2025, 10, 1), "u", None, "failed", None, p) for i, p in rows], LOGINS)
    got = {r.event_id: r for r in users.login_details(df).collect()}
    assert (got[1].os, got[1].country, got[1].device_type) == ("android", " us ", "broswer")
    assert (got[2].city, got[2].browser, got[2].app_version) == (None, "Firefox", "1.0")
    assert all(getattr(got[i], f) is None for i in (3, 4) for f in users.LOGIN_DETAIL_FIELDS)
    assert (got[5].failure_reason, got[5].city) == ("network_error", None)


def test_only_whole_json_values_are_read(spark):
    # Made-up payloads: the first two are valid JSON.
    texts = [
        '{"os":"ios"}',
        '{"os":"a","os":"ios"}',
        "{'os':'ios'}",
        '{"os":"ios"} trailing',
        '{"os":"ios"},',
        '{"os":"ios","x":NaN}',
        "",
    ]
    schema = StructType().add("os", StringType())
    rows = (
        spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
        .select("i", parse_payload(F.col("t"), schema)["os"].alias("os"), is_json(F.col("t")).alias("good"))
        .orderBy("i")
        .collect()
    )
    assert [r.os for r in rows] == ["ios", "ios"] + [None] * 5
    assert [r.good for r in rows] == [True, True] + [False] * 5


def test_empty_user_ids_and_absurd_quantities(spark):
    logins = spark.createDataFrame(
        [(dt.datetime(2025, 10, 1), ""), (dt.datetime(2025, 10, 1), "a")], "timestamp timestamp_ntz, user_id string"
    )
    assert reports.approx_daily_active_users(logins).first().approx_users == 2
    price = F.lit("2.50").cast("decimal(10,2)")
    row = spark.range(1).select(line_amount(price, F.lit(10**17)).alias("x"), line_amount(price, F.lit(2)).alias("y")).first()
    assert row.x is None and str(row.y) == "5.00"
