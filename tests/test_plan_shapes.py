"""Plan properties that matter at scale: pushed filters, no Python in batch
queries, no nested-loop or cartesian joins."""

import pytest

from cartwheel import jobs
from cartwheel.operators.sessions import cart_events
from cartwheel.sources.raw import read_raw

BATCH = [
    "dim_user", "dim_product", "observed_prices", "user_login_stats", "users_without_signup", "login_summary",
    "daily_login_summary", "approx_daily_active_users", "status_change_counts", "latest_status", "open_orders",
    "status_transitions", "order_ageing", "delivery_tracking", "cancellation_refunds", "refund_check",
    "order_amount_check", "session_details", "search_result_counts", "cart_state", "checkout_summary",
    "abandoned_carts", "order_lines", "purchase_line_check", "resume_date", "sessions_to_load",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH)
def test_no_python_and_no_pairwise_join(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    for operator in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert operator not in plan, operator


@pytest.mark.parametrize(
    "name, column",
    [("dim_product", "order_date"), ("daily_login_summary", "timestamp"), ("latest_status", "timestamp"),
     ("observed_prices", "order_date"), ("status_change_counts", "timestamp")],
)
def test_time_filters_reach_the_scan(spark, sf001, name, column):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line and column in line.split("PushedFilters")[1]]
    assert pushed, plan


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(jobs.user_login_stats(spark, sf001))
    assert "parameters" not in plan and "ip_address" not in plan


# Scans with a payload to parse, per query.
PARSES = {
    "session_details": 1, "login_details": 1, "stg_login_events": 1, "order_lines": 1, "session_facts": 2,
    "purchase_line_check": 1,
}


@pytest.mark.parametrize("name", sorted(PARSES))
def test_each_payload_is_parsed_once(spark, sf001, name):
    plan = getattr(jobs, name)(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(") == PARSES[name]


def test_cart_events_are_parsed_once(spark, sf001):
    """``cart_state`` stores its events midway, so the plan of that part is looked at."""
    events = cart_events(read_raw(spark, sf001, "session_events"))
    assert events._jdf.queryExecution().optimizedPlan().toString().count("from_json(") == 1
