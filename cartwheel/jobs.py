"""Ready-to-run queries over a folder of raw shop tables.

Each function takes a session and the folder holding the raw Parquet tables
(``<tables_dir>/<name>.parquet``), reads only the tables it needs with their
declared schemas and returns a lazy DataFrame. Parameters default to the
shop's reporting window: activity runs 2025-09-01 to 2025-11-30, so the day
after it, 2025-12-01 00:00, is the default ``as_of``.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators import accounts, facts, journeys, marts, orders, reports, sessions, staging, trends, typos, users
from cartwheel.plans import cleaning, nightly, refresh, signups, snapshot, staging_layer as layer, status_job
from cartwheel.plans.layout import Warehouse
from cartwheel.runtime import new_run_dir
from cartwheel.schemas import RAW_TABLES
from cartwheel.sources import ids, ingest, jdbc
from cartwheel.sources.raw import read_raw, read_raw_tables
from cartwheel.sources.store import append_table, replace_table, table_exists

DEFAULT_AS_OF = dt.datetime(2025, 12, 1)
DEFAULT_RUN_DATE = dt.date(2025, 11, 15)
DEFAULT_DAY = dt.date(2025, 11, 30)
DEFAULT_BATCH_DAY = dt.date(2025, 11, 20)
DEFAULT_BACKFILL_START = dt.date(2025, 9, 29)
DEFAULT_BACKFILL_END = dt.date(2025, 12, 1)
DEFAULT_CATCHUP_END = dt.date(2025, 12, 31)


def dim_user(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """User dimension: one row per signup with login and purchase recency."""
    return marts.dim_user(
        read_raw(spark, tables_dir, "signup_events"),
        read_raw(spark, tables_dir, "login_events"),
        read_raw(spark, tables_dir, "shop_orders"),
        as_of,
    )


def _raw(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_raw(spark, tables_dir, name)


# Staging views ---------------------------------------------------------------


def _staging(model: str):
    table, projection = staging.STAGING_MODELS[model]

    def run(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
        return projection(_raw(spark, tables_dir, table), as_of)

    run.__name__ = model
    run.__doc__ = f"Staging view ``{model}`` of raw table ``{table}`` at ``as_of``."
    return run


stg_login_events = _staging("stg_login_events")
stg_signup_events = _staging("stg_signup_events")
stg_session_events = _staging("stg_session_events")
stg_orders = _staging("stg_orders")
stg_order_items = _staging("stg_order_items")
stg_products = _staging("stg_products")
stg_order_status_events = _staging("stg_order_status_events")
stg_refund_return_events = _staging("stg_refund_return_events")


# Marts -----------------------------------------------------------------------


def dim_product(spark: SparkSession, tables_dir: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Product snapshot of ``run_date``."""
    return marts.dim_product(
        _raw(spark, tables_dir, "products"),
        _raw(spark, tables_dir, "order_items"),
        _raw(spark, tables_dir, "shop_orders"),
        run_date,
    )


def user_login_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-user login dates, attempts and distinct login days."""
    return marts.user_login_stats(_raw(spark, tables_dir, "login_events"))


def user_purchase_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-user first and last purchase date and order count."""
    return marts.user_purchase_stats(_raw(spark, tables_dir, "shop_orders"))


def observed_prices(spark: SparkSession, tables_dir: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Distinct (product, unit price) pairs sold on ``run_date``."""
    return marts.observed_prices(
        _raw(spark, tables_dir, "order_items"), _raw(spark, tables_dir, "shop_orders"), run_date
    )


def key_violations(spark: SparkSession, tables_dir: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Repeated or NULL (product_id, date_key) keys in the snapshot batch of ``run_date``."""
    return ids.key_violations(dim_product(spark, tables_dir, run_date), ["product_id", "date_key"])


# Users and logins ------------------------------------------------------------


def users_without_signup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users with logins but no signup, with their first login time."""
    return users.users_without_signup(_raw(spark, tables_dir, "login_events"), _raw(spark, tables_dir, "signup_events"))


def known_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct user ids of login attempts."""
    return users.known_users(_raw(spark, tables_dir, "login_events"))


def login_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All nine login payload keys as columns."""
    return users.login_details(_raw(spark, tables_dir, "login_events"))


def sessions_to_load(
    spark: SparkSession, tables_dir: str, day: dt.date = DEFAULT_DAY, skip_loaded: bool = False
) -> DataFrame:
    """Successful logins a clickstream load must cover on ``day``."""
    return users.sessions_to_load(
        _raw(spark, tables_dir, "login_events"), _raw(spark, tables_dir, "session_events"), day, skip_loaded
    )


# Reports ---------------------------------------------------------------------


def login_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-table login summary with exact distinct users."""
    return reports.login_summary(_raw(spark, tables_dir, "login_events"))


def daily_login_summary(spark: SparkSession, tables_dir: str, day: dt.date = DEFAULT_DAY) -> DataFrame:
    """Login attempts and exact distinct users on ``day``."""
    return reports.daily_login_summary(_raw(spark, tables_dir, "login_events"), day)


def approx_daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-day attempts and sketched distinct users."""
    return reports.approx_daily_active_users(_raw(spark, tables_dir, "login_events"))


def approx_login_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-table login summary with sketched distinct users."""
    return reports.approx_login_summary(_raw(spark, tables_dir, "login_events"))


def table_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count of each raw table."""
    return reports.table_counts(read_raw_tables(spark, tables_dir))


def event_type_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clickstream events per event type, largest first."""
    return reports.event_type_distribution(_raw(spark, tables_dir, "session_events"))


def status_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status events per status, largest first."""
    return reports.status_distribution(_raw(spark, tables_dir, "order_status_events"))


def refund_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refund and return rows per event type."""
    return reports.refund_type_counts(_raw(spark, tables_dir, "refund_return_events"))


def status_change_counts(spark: SparkSession, tables_dir: str, day: dt.date = DEFAULT_BATCH_DAY) -> DataFrame:
    """Status changes per status on ``day``, zeros included, plus a total."""
    return reports.status_change_counts(_raw(spark, tables_dir, "order_status_events"), day)


def resume_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day on which a stopped status job resumes."""
    return reports.resume_date(_raw(spark, tables_dir, "order_status_events"), _raw(spark, tables_dir, "shop_orders"))


def product_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first five catalog rows by product id."""
    return reports.product_preview(_raw(spark, tables_dir, "products"))


# Orders ----------------------------------------------------------------------


def latest_status(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Each order's newest status event at ``as_of``."""
    return orders.latest_status(_raw(spark, tables_dir, "order_status_events"), as_of)


def open_orders(
    spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF, point_in_time: bool = False
) -> DataFrame:
    """Unfinished orders with their status at ``as_of``."""
    return orders.open_orders(
        _raw(spark, tables_dir, "shop_orders"), _raw(spark, tables_dir, "order_status_events"), as_of, point_in_time
    )


def status_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each status change checked against the lifecycle rules."""
    return orders.status_transitions(
        _raw(spark, tables_dir, "order_status_events"), _raw(spark, tables_dir, "shop_orders")
    )


def order_ageing(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Days each open order has spent in its status, and whether a step is due."""
    return orders.order_ageing(open_orders(spark, tables_dir, as_of), as_of)


def delivery_tracking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered events with their shipped event's tracking number and carrier."""
    return orders.delivery_tracking(_raw(spark, tables_dir, "order_status_events"))


def cancellation_refunds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refund rows owed for cancelled orders."""
    return orders.cancellation_refunds(
        _raw(spark, tables_dir, "order_status_events"), _raw(spark, tables_dir, "shop_orders")
    )


def refund_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refunded events against refund rows and cancellation amounts, per order."""
    return orders.refund_check(
        _raw(spark, tables_dir, "order_status_events"),
        _raw(spark, tables_dir, "refund_return_events"),
        _raw(spark, tables_dir, "shop_orders"),
    )


def order_amount_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored orders against their lines and their own arithmetic."""
    return orders.order_amount_check(_raw(spark, tables_dir, "shop_orders"), _raw(spark, tables_dir, "order_items"))


# Clickstream -----------------------------------------------------------------


def session_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clickstream events with typed payload columns."""
    return sessions.session_details(_raw(spark, tables_dir, "session_events"))


def search_result_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog names matching each search, ignoring case."""
    return sessions.search_result_counts(_raw(spark, tables_dir, "session_events"), _raw(spark, tables_dir, "products"))


def cart_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final cart of every session."""
    return sessions.cart_state(_raw(spark, tables_dir, "session_events"))


def checkout_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Value and line count of every non-empty cart."""
    return sessions.checkout_summary(
        sessions.surviving_cart_lines(sessions.cart_events(_raw(spark, tables_dir, "session_events")))
    )


def abandoned_carts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-empty carts of sessions that never purchased."""
    return sessions.abandoned_carts(_raw(spark, tables_dir, "session_events"))


def order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines announced by purchase events."""
    return sessions.order_lines(_raw(spark, tables_dir, "session_events"))


def purchase_line_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Announced purchase lines against stored order lines, per order."""
    return sessions.purchase_line_check(_raw(spark, tables_dir, "session_events"), _raw(spark, tables_dir, "order_items"))


# Pipelines that write ----------------------------------------------------------
#
# These write under ``warehouse_dir`` (or ``snapshot_dir``); by default a fresh
# folder in the cluster's shared folder (``spark.checkpoint.dir``) is used.


def warehouse_refresh(
    spark: SparkSession,
    tables_dir: str,
    warehouse_dir: str | None = None,
    as_of: dt.datetime = DEFAULT_AS_OF,
    run_date: dt.date | None = None,
) -> DataFrame:
    """Publish staging views, rebuild dim_user and dim_date, upsert dim_product."""
    warehouse = Warehouse(warehouse_dir or new_run_dir(spark, "warehouse"))
    return refresh.warehouse_refresh(spark, tables_dir, warehouse, as_of, run_date)


def staging_layer(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Publish the staging models as lasting views and list what a new session finds in their schema."""
    layer.publish_staging_layer(spark, tables_dir, as_of)
    return layer.describe_layer(spark.newSession())


def dim_product_backfill(
    spark: SparkSession,
    tables_dir: str,
    snapshot_dir: str | None = None,
    start: dt.date = DEFAULT_BACKFILL_START,
    end: dt.date = DEFAULT_BACKFILL_END,
) -> DataFrame:
    """Backfill the product snapshot for ``start`` to ``end`` in one job and one write."""
    path = snapshot_dir or new_run_dir(spark, "dim_product")
    return snapshot.backfill_snapshot(
        spark,
        _raw(spark, tables_dir, "products"),
        _raw(spark, tables_dir, "order_items"),
        _raw(spark, tables_dir, "shop_orders"),
        path,
        start,
        end,
    )


def raw_ingest(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Load the raw files into typed tables, quarantining rows with bad keys or JSON."""
    warehouse = Warehouse(warehouse_dir or new_run_dir(spark, "warehouse"))
    return ingest.raw_ingest(spark, tables_dir, warehouse)


DERBY_DRIVER = "org.apache.derby.iapi.jdbc.AutoloadedDriver"


def jdbc_roundtrip(spark: SparkSession, tables_dir: str, url: str | None = None, partitions: int = 8) -> DataFrame:
    """Write the status log over JDBC and read it back in parallel id ranges.

    Without a ``url`` an in-memory embedded Derby database private to this
    process is used, which suits a single-machine check only: on a cluster,
    pass the URL of a database every executor can reach.
    """
    if url is None:
        url = f"jdbc:derby:memory:cartwheel_{uuid.uuid4().hex};create=true"
        driver = DERBY_DRIVER
    else:
        driver = None
    status = _raw(spark, tables_dir, "order_status_events")
    return jdbc.jdbc_roundtrip(spark, status, url, "ORDER_STATUS_EVENTS", "status_event_id", partitions, driver)


def _land_once(spark: SparkSession, tables_dir: str, warehouse: Warehouse, table: str) -> None:
    """Copy a raw table, all its rows, into a warehouse that lacks it; a later run keeps what jobs appended."""
    path = warehouse.raw(table)
    if not table_exists(spark, path):
        append_table(_raw(spark, tables_dir, table), path, RAW_TABLES[table])


def advance_orders(
    spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None, as_of: dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Land the status log in a warehouse that has none yet, then run the daily status step at ``as_of``."""
    warehouse = Warehouse(warehouse_dir or new_run_dir(spark, "warehouse"))
    _land_once(spark, tables_dir, warehouse, "order_status_events")
    return status_job.advance_status_log(
        spark, _raw(spark, tables_dir, "shop_orders"), warehouse.raw("order_status_events"), as_of
    )


def order_status_catchup(
    spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None, end_day: dt.date = DEFAULT_CATCHUP_END
) -> DataFrame:
    """Land the status log in a warehouse that has none yet, then run the status step for each midnight from the resume day."""
    warehouse = Warehouse(warehouse_dir or new_run_dir(spark, "warehouse"))
    _land_once(spark, tables_dir, warehouse, "order_status_events")
    return status_job.order_status_catchup(
        spark, _raw(spark, tables_dir, "shop_orders"), warehouse.raw("order_status_events"), end_day
    )


def infer_signups(
    spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None, lead_minutes: int = 30
) -> DataFrame:
    """Land the signup table in a warehouse that has none yet, then append inferred signups for users without one."""
    warehouse = Warehouse(warehouse_dir or new_run_dir(spark, "warehouse"))
    _land_once(spark, tables_dir, warehouse, "signup_events")
    return signups.infer_signups(
        spark, _raw(spark, tables_dir, "login_events"), warehouse.raw("signup_events"), lead_minutes
    )


def nightly_run(
    spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None, as_of: dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """The whole nightly schedule over the raw files landed in ``tables_dir``."""
    warehouse = Warehouse(warehouse_dir or new_run_dir(spark, "warehouse"))
    return nightly.nightly_run(spark, tables_dir, warehouse, as_of, run_date=DEFAULT_DAY)


# Shop reporting ----------------------------------------------------------------


def daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-day order amounts, refunds and net revenue."""
    return reports.daily_revenue(_raw(spark, tables_dir, "shop_orders"), _raw(spark, tables_dir, "refund_return_events"))


def session_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-day sessions and how many reached view, cart, checkout and purchase."""
    return reports.session_funnel(_raw(spark, tables_dir, "session_events"))


# Cleaning ----------------------------------------------------------------------


def clean_session_events(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """The clickstream without repeated events; the surplus copies go to quarantine."""
    warehouse = Warehouse(warehouse_dir or new_run_dir(spark, "warehouse"))
    return cleaning.clean_session_events(
        spark,
        _raw(spark, tables_dir, "session_events"),
        warehouse.mart("clean_session_events"),
        warehouse.quarantine("session_event_copies"),
    )


def broken_links(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Linked, NULL and orphan rows of each link between the raw tables; orphans go to quarantine."""
    warehouse = Warehouse(warehouse_dir or new_run_dir(spark, "warehouse"))
    return cleaning.broken_links(spark, read_raw_tables(spark, tables_dir), warehouse.quarantine("broken_links"))


# Facts and analyses ------------------------------------------------------------


def order_facts(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Each order with its lines, status, delivery times, refunds and place in the customer's history."""
    return facts.order_facts(
        _raw(spark, tables_dir, "shop_orders"),
        _raw(spark, tables_dir, "order_items"),
        _raw(spark, tables_dir, "order_status_events"),
        _raw(spark, tables_dir, "refund_return_events"),
        as_of,
    )


def session_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each session's login, device and country with what the visitor did and spent."""
    return facts.session_facts(
        _raw(spark, tables_dir, "login_events"),
        _raw(spark, tables_dir, "session_events"),
        _raw(spark, tables_dir, "shop_orders"),
    )


def product_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views, carts, orders, sales, returns and rating of each product."""
    return facts.product_performance(
        _raw(spark, tables_dir, "products"),
        _raw(spark, tables_dir, "session_events"),
        _raw(spark, tables_dir, "order_items"),
        _raw(spark, tables_dir, "refund_return_events"),
    )


def signup_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each weekly signup cohort that logs in during every following week."""
    return facts.signup_retention(_raw(spark, tables_dir, "signup_events"), _raw(spark, tables_dir, "login_events"))


def product_price_history(
    spark: SparkSession,
    tables_dir: str,
    start: dt.date = DEFAULT_BACKFILL_START,
    end: dt.date = DEFAULT_BACKFILL_END,
) -> DataFrame:
    """Periods during which each product stood at each price, from ``start`` to ``end``."""
    daily = marts.dim_product_range(
        _raw(spark, tables_dir, "products"),
        _raw(spark, tables_dir, "order_items"),
        _raw(spark, tables_dir, "shop_orders"),
        start,
        end,
    )
    return facts.product_price_history(daily)


def bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pair of products found in one order, with its count and lift."""
    return facts.bought_together(_raw(spark, tables_dir, "order_items"))


# Journeys ----------------------------------------------------------------------


def last_touch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last search or view of each order line's product by the same user before the order."""
    return journeys.last_touch(
        _raw(spark, tables_dir, "order_items"),
        _raw(spark, tables_dir, "shop_orders"),
        _raw(spark, tables_dir, "session_events"),
        _raw(spark, tables_dir, "products"),
    )


def visit_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits that go from a search to a view, a cart and a purchase within half an hour."""
    return journeys.visit_paths(_raw(spark, tables_dir, "session_events"))


def failed_login_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts with three or more failed logins in a row, and whether a successful one followed."""
    return journeys.failed_login_runs(_raw(spark, tables_dir, "login_events"))


def visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's activity split into visits by pauses of more than half an hour."""
    return journeys.visits(_raw(spark, tables_dir, "session_events"))


# Trends ------------------------------------------------------------------------


def active_users_28_days(spark: SparkSession, tables_dir: str, days: int = 28) -> DataFrame:
    """Exact number of users with a login attempt in the 28 days up to each day."""
    return trends.active_users(_raw(spark, tables_dir, "login_events"), days)


def revenue_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales by month, category and brand, by every combination of them, and in total."""
    return trends.revenue_levels(
        _raw(spark, tables_dir, "order_items"), _raw(spark, tables_dir, "shop_orders"), _raw(spark, tables_dir, "products")
    )


def delivery_time_percentiles(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Store a summary per carrier and delivery day, then answer each month from the stored ones."""
    path = Warehouse(warehouse_dir or new_run_dir(spark, "warehouse")).mart("delivery_times")
    replace_table(trends.delivery_time_summaries(_raw(spark, tables_dir, "order_status_events")), path)
    return trends.delivery_time_percentiles(spark.read.parquet(path), F.trunc("day", "month").alias("month"))


def top_search_terms(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Store a summary of the searches of each day, then list the terms with one percent of them or more."""
    path = Warehouse(warehouse_dir or new_run_dir(spark, "warehouse")).mart("search_terms")
    replace_table(trends.search_term_summaries(_raw(spark, tables_dir, "session_events")), path)
    return trends.top_search_terms(spark.read.parquet(path))


def linked_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of accounts that share devices or email addresses, directly or through others."""
    return accounts.linked_accounts(_raw(spark, tables_dir, "login_events"), _raw(spark, tables_dir, "signup_events"))


def typo_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every search made, the products whose names come within two edits per word."""
    return typos.typo_search(_raw(spark, tables_dir, "session_events"), _raw(spark, tables_dir, "products"))
