"""Staging models as lasting views.

The raw files are declared as tables of schema ``raw`` and the eight models as
views over them in schema ``staging``. Both live in the session catalog, so every
later session of the same metastore finds them by name. (Without a metastore the
catalog lasts as long as the Spark application.) A lasting view must be stated in
SQL; each returns the same rows and columns as the projection of its name in
``cartwheel.operators.staging``.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.schemas import LOGIN_PAYLOAD, RAW_TABLES
from cartwheel.sources.raw import table_path


def _rounded(time: str) -> str:
    """SQL for a time rounded to the nearest second, halves up."""
    shifted = f"({time} + INTERVAL '0.5' SECOND)"
    return f"{shifted} - make_dt_interval(0, 0, 0, extract(SECOND FROM {shifted}) % 1)"


# The payload counts only if all of its text is one JSON value: then `end` is reached.
_LOGIN_JSON = f"""
    SELECT *, from_json(
        concat('{{"v":', parameters, ',"end":1}}'),
        '`v` {LOGIN_PAYLOAD.simpleString()}, `end` INT',
        map('mode', 'PERMISSIVE', 'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')
    ) AS json
    FROM raw.login_events"""

# View name -> its query; {loaded} stands for the load time.
STAGING_VIEWS = {
    "stg_login_events": f"""
        SELECT event_id, to_date(timestamp) AS event_date, hour(timestamp) AS event_hour,
               user_id, session_id, status, ip_address,
               p.device_type, p.app_version, p.country, p.login_method, p.os AS operating_system, p.mac_address,
               {{loaded}} AS load_timestamp, {_rounded("timestamp")} AS event_timestamp
        FROM (SELECT *, CASE WHEN json.`end` = 1 THEN json.v END AS p FROM ({_LOGIN_JSON}))""",
    "stg_signup_events": f"""
        SELECT signup_id, user_id, to_date(timestamp) AS signup_date, hour(timestamp) AS signup_hour,
               signup_method, email, first_name, last_name, concat(first_name, ' ', last_name) AS full_name,
               address, country, city, state, postal_code,
               {{loaded}} AS load_timestamp, {_rounded("timestamp")} AS event_timestamp
        FROM raw.signup_events""",
    "stg_session_events": f"""
        SELECT event_id, to_date(timestamp) AS session_date, hour(timestamp) AS session_hour,
               user_id, session_id, event_type, parameters,
               {{loaded}} AS load_timestamp, {_rounded("timestamp")} AS event_timestamp
        FROM raw.session_events""",
    "stg_orders": f"""
        SELECT order_id, to_date(o.order_date) AS order_date, hour(o.order_date) AS order_hour,
               user_id, session_id, subtotal, discount_amount, tax, shipping, total,
               {{loaded}} AS load_timestamp, {_rounded("o.order_date")} AS event_timestamp
        FROM raw.shop_orders o""",
    "stg_order_items": """
        SELECT order_item_id, order_id, product_id, product_name, product_category, quantity, unit_price, line_total,
               {loaded} AS load_timestamp
        FROM raw.order_items""",
    "stg_products": f"""
        SELECT product_id, product_name, product_category, product_price, product_brand,
               {{loaded}} AS load_timestamp, {_rounded("created_at")} AS created_timestamp
        FROM raw.products""",
    "stg_order_status_events": f"""
        SELECT status_event_id, to_date(timestamp) AS order_status_date, hour(timestamp) AS order_status_hour,
               order_id, status, tracking_number, carrier, notes,
               {{loaded}} AS load_timestamp, {_rounded("timestamp")} AS event_timestamp
        FROM raw.order_status_events""",
    "stg_refund_return_events": f"""
        SELECT event_id, to_date(event_date) AS refund_return_date, hour(event_date) AS refund_return_hour,
               order_id, event_type, refund_amount, returned_items, reason, status,
               {{loaded}} AS load_timestamp, {_rounded("event_date")} AS event_timestamp
        FROM raw.refund_return_events""",
}


def _declare_raw(spark: SparkSession, tables_dir: str, table: str) -> None:
    """Declare a raw file as table ``raw.<table>``, or point that table at it."""
    name, path = f"raw.{table}", table_path(tables_dir, table)
    if not spark.catalog.tableExists(name):
        spark.catalog.createTable(name, path=path, source="parquet", schema=RAW_TABLES[table])
    location = path.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
    spark.catalog.refreshTable(name)


def publish_staging_layer(spark: SparkSession, tables_dir: str, as_of: dt.datetime) -> list[str]:
    """Publish the staging views over the raw files in ``tables_dir`` and return their names.

    Views hold no data: rows appended to a raw table show up in them. Publishing
    again replaces them.
    """
    spark.sql("CREATE SCHEMA IF NOT EXISTS raw")
    spark.sql("CREATE SCHEMA IF NOT EXISTS staging")
    for table in RAW_TABLES:
        _declare_raw(spark, tables_dir, table)
    loaded = _rounded(f"TIMESTAMP_NTZ '{as_of.replace(tzinfo=None).isoformat(sep=' ')}'")
    for view, query in STAGING_VIEWS.items():
        spark.sql(f"CREATE OR REPLACE VIEW staging.{view} AS {query.replace('{loaded}', loaded)}")
    return [f"staging.{view}" for view in STAGING_VIEWS]


def describe_layer(spark: SparkSession, schema: str = "staging") -> DataFrame:
    """Name, columns and row count of every view that ``spark`` finds in ``schema``."""
    views = [t.name for t in spark.catalog.listTables(schema) if not t.isTemporary]
    found = [(name, spark.table(f"{schema}.{name}")) for name in sorted(views)]
    return reduce(
        DataFrame.unionByName,
        [
            view.agg(
                F.lit(name).alias("view_name"),
                F.array(*[F.lit(c) for c in view.columns]).alias("column_names"),
                F.count("*").alias("row_count"),
            )
            for name, view in found
        ],
    )
