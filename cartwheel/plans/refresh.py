"""Nightly warehouse refresh: staging views, full rebuild of the user and date
dimensions and the keyed upsert of the day's product snapshot."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators import marts
from cartwheel.plans.layout import Warehouse
from cartwheel.plans.snapshot import upsert_snapshot
from cartwheel.plans.staging_layer import publish_staging_layer
from cartwheel.sources.raw import RAW_TABLE_NAMES, read_raw_tables
from cartwheel.sources.store import publish_version, read_version


def warehouse_refresh(
    spark: SparkSession,
    tables_dir: str,
    warehouse: Warehouse,
    as_of: dt.datetime,
    run_date: dt.date | None = None,
    calendar: tuple[dt.date, dt.date] = (dt.date(2025, 1, 1), dt.date(2030, 12, 31)),
) -> DataFrame:
    """Refresh the warehouse from the raw tables and return row counts per model.

    All eight raw tables are opened with their declared schemas before any
    write, so a missing file fails the run before any mart is replaced. The
    staging models are published as lasting views in schema ``staging``;
    ``dim_user`` and ``dim_date`` get a new version, which readers see once it is
    whole, and ``dim_product`` is upserted for ``run_date`` (default: the date of ``as_of``). The returned
    counts are read back from what was published. Running twice with the same
    arguments leaves every output unchanged.
    """
    run_date = run_date or as_of.date()
    raw = read_raw_tables(spark, tables_dir, RAW_TABLE_NAMES)

    published = [
        (view.split(".")[1], "staging", spark.table(view)) for view in publish_staging_layer(spark, tables_dir, as_of)
    ]

    user = marts.dim_user(raw["signup_events"], raw["login_events"], raw["shop_orders"], as_of)
    calendar_df = marts.dim_date(spark, *calendar)
    day = marts.dim_product(raw["products"], raw["order_items"], raw["shop_orders"], run_date)

    publish_version(spark, user, warehouse.mart("dim_user"))
    publish_version(spark, calendar_df, warehouse.mart("dim_date"))
    snapshot = upsert_snapshot(spark, day, warehouse.mart("dim_product"))

    published.append(("dim_user", "marts", read_version(spark, warehouse.mart("dim_user"), user.schema)))
    published.append(("dim_date", "marts", read_version(spark, warehouse.mart("dim_date"), calendar_df.schema)))
    published.append(("dim_product", "marts", snapshot))

    counts = [
        df.agg(F.lit(model).alias("model"), F.lit(layer).alias("layer"), F.count(F.lit(1)).alias("rows"))
        for model, layer, df in published
    ]
    out = counts[0]
    for part in counts[1:]:
        out = out.unionByName(part)
    return out

