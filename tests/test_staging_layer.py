import datetime as dt

import pytest
from pyspark.sql import functions as F

from cartwheel import jobs
from cartwheel.operators.staging import STAGING_MODELS
from cartwheel.plans.staging_layer import describe_layer, publish_staging_layer
from cartwheel.schemas import RAW_TABLES
from cartwheel.sources.raw import read_raw, read_raw_tables
from cartwheel.sources.store import append_table, publish_version, read_version
from tests.compare import rows_of_spark

AS_OF = dt.datetime(2025, 12, 1, 0, 0, 0, 500000)


def test_views_equal_the_staging_projections(spark, odd_dir):
    publish_staging_layer(spark, odd_dir, AS_OF)
    later = spark.newSession()
    for name, (table, projection) in STAGING_MODELS.items():
        view, expected = later.table(f"staging.{name}"), projection(read_raw(spark, odd_dir, table), AS_OF)
        assert [(f.name, f.dataType) for f in view.schema] == [(f.name, f.dataType) for f in expected.schema]
        assert rows_of_spark(view) == rows_of_spark(expected)


def test_views_show_appended_rows_and_publishing_again_leaves_eight(spark, odd_dir, scratch):
    for name, rows in read_raw_tables(spark, odd_dir).items():
        append_table(rows, f"{scratch}/{name}.parquet", RAW_TABLES[name])
    before = {r.view_name: r.row_count for r in jobs.staging_layer(spark, scratch).collect()}
    extra = read_raw(spark, odd_dir, "products").limit(3)
    append_table(extra, f"{scratch}/products.parquet", RAW_TABLES["products"])
    after = {r.view_name: r.row_count for r in describe_layer(spark.newSession()).collect()}
    assert len(after) == 8
    assert after == before | {"stg_products": before["stg_products"] + 3}
    assert jobs.staging_layer(spark, scratch).count() == 8


def test_a_version_that_broke_off_is_never_read(spark, scratch):
    path = f"{scratch}/mart"
    with pytest.raises(FileNotFoundError):
        read_version(spark, path, spark.range(1).schema)
    publish_version(spark, spark.range(5), path)
    broken = spark.range(100, numPartitions=20).select(
        F.when(F.col("id") < 99, F.col("id")).otherwise(F.raise_error(F.lit("stop")).cast("long")).alias("id")
    )
    with pytest.raises(Exception, match="stop"):
        publish_version(spark, broken, path)
    assert read_version(spark, path, spark.range(1).schema).count() == 5
    publish_version(spark, spark.range(7), path)
    assert read_version(spark, path, spark.range(1).schema).count() == 7
