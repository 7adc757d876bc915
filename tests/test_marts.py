import datetime as dt

import pytest

from cartwheel import jobs
from cartwheel.operators import marts
from cartwheel.oracles import reference_sql
from tests.compare import assert_same, duck


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_dim_user_matches_reference_sql(spark, request, folder):
    tables = request.getfixturevalue(folder)
    assert_same(jobs.dim_user(spark, tables), duck(tables), reference_sql()["dim_user"])


def test_dim_user_worked_cases(spark):
    signups = spark.createDataFrame(
        [
            (1, "u1", dt.datetime(2025, 9, 30, 23, 50)),
            (2, "u2", dt.datetime(2025, 10, 2, 8, 0)),
            (3, "u3", dt.datetime(2025, 10, 3, 9, 0)),
        ],
        "signup_id long, user_id string, timestamp timestamp_ntz",
    ).selectExpr("*", "'email' signup_method", "'US' country", "null state", "null city")
    logins = spark.createDataFrame(
        [
            ("u1", dt.datetime(2025, 10, 1, 0, 10)),
            ("u1", dt.datetime(2025, 10, 1, 0, 12)),
            ("u1", dt.datetime(2025, 10, 5, 10, 0)),
            ("u2", dt.datetime(2025, 10, 2, 8, 30)),
            ("u4", dt.datetime(2025, 10, 4, 7, 0)),
            ("u4", dt.datetime(2025, 10, 6, 7, 0)),
        ],
        "user_id string, timestamp timestamp_ntz",
    )
    orders = spark.createDataFrame(
        [("u1", dt.datetime(2025, 10, 5, 12)), ("u1", dt.datetime(2025, 10, 7, 12))],
        "user_id string, order_date timestamp_ntz",
    )
    got = {
        r.user_id: r
        for r in marts.dim_user(signups, logins, orders, dt.datetime(2025, 10, 10, 12)).collect()
    }
    assert set(got) == {"u1", "u2", "u3"}
    u1, u2, u3 = got["u1"], got["u2"], got["u3"]
    assert (u1.days_to_first_login, u1.days_since_last_login, u1.total_logins, u1.login_days) == (1, 5, 3, 2)
    assert (u1.has_purchased, u1.days_to_first_purchase, u1.days_since_last_purchase) == (True, 4, 3)
    assert (u2.days_to_first_login, u2.days_since_last_login, u2.total_logins, u2.login_days) == (0, 8, 1, 1)
    assert (u2.has_purchased, u2.days_to_first_purchase) == (False, None)
    assert (u3.total_logins, u3.login_days, u3.has_purchased) == (None, None, False)
