"""Raw ingest: typed load of shop files with key and JSON validation.

Rows whose key is NULL or repeated (every copy), or whose JSON column holds
text that does not parse, go to a quarantine table with the reason; all other
rows go to the typed raw table unchanged. Both are replaced on every run, so
re-ingesting the same files gives the same tables rather than doubled ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions.payloads import is_json
from cartwheel.schemas import JSON_COLUMNS, RAW_TABLES, TIME_COLUMNS, key_column
from cartwheel.sources.raw import read_raw
from cartwheel.sources.store import replace_table


def validate(df: DataFrame, table: str) -> DataFrame:
    """Add ``reject_reason``: NULL for a good row, else why it is bad.

    Repeated keys are found by aggregating the key column and joining back
    only the repeated values, which are few, so the join side stays small.
    """
    key = key_column(table)
    repeated = (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("_copies"))
        .where(F.col("_copies") > 1)
        .select(key, F.lit(True).alias("_repeated"))
    )
    checked = df.join(repeated, key, "left")
    reasons = [
        F.when(F.col(key).isNull(), F.lit("null key")),
        F.when(F.col("_repeated"), F.lit("repeated key")),
    ]
    json_col = JSON_COLUMNS.get(table)
    if json_col:
        reasons.append(
            F.when(
                ~is_json(F.col(json_col)),
                F.lit(f"invalid json in {json_col}"),
            )
        )
    return checked.select(*df.columns, F.concat_ws("; ", *reasons).alias("reject_reason")).withColumn(
        "reject_reason", F.when(F.col("reject_reason") != "", F.col("reject_reason"))
    )


def clustered(rows: DataFrame, table: str) -> DataFrame:
    """Rows of a raw table, dealt out and sorted by time (tables without one: by key).

    Each file and row group then covers a narrow time range, so the day filters of later
    jobs, pushed down to Parquet, skip most of them. The key parts rows of equal or no time.
    """
    order = [F.col(c).asc_nulls_first() for c in dict.fromkeys([TIME_COLUMNS.get(table, key_column(table)), key_column(table)])]
    return rows.repartitionByRange(*order).sortWithinPartitions(*order)


def raw_ingest(spark: SparkSession, source_dir: str, warehouse, tables: tuple[str, ...] | None = None) -> DataFrame:
    """Load every raw table from ``source_dir`` into the warehouse and report counts.

    Each table is validated once and cut from its lineage, then split into
    the typed target and the quarantine; the counts are read back from what
    was written, so ``rows_read = rows_loaded + rows_quarantined`` holds for
    the stored tables.
    """
    reports = []
    for table in tables or tuple(RAW_TABLES):
        schema = RAW_TABLES[table]
        checked = validate(read_raw(spark, source_dir, table), table).checkpoint(eager=True)
        good = clustered(checked.where(F.col("reject_reason").isNull()).select(*schema.fieldNames()), table)
        bad = checked.where(F.col("reject_reason").isNotNull()).withColumn("table_name", F.lit(table))
        replace_table(good, warehouse.raw(table))
        replace_table(bad, warehouse.quarantine(table))
        loaded = spark.read.schema(schema).parquet(warehouse.raw(table))
        quarantined = spark.read.schema(bad.schema).parquet(warehouse.quarantine(table))
        counted = loaded.select(F.lit(1).alias("_l"), F.lit(0).alias("_q")).unionByName(
            quarantined.select(F.lit(0).alias("_l"), F.lit(1).alias("_q"))
        )
        reports.append(
            counted.agg(
                F.lit(table).alias("table_name"),
                F.count(F.lit(1)).alias("rows_read"),
                F.sum("_l").cast("long").alias("rows_loaded"),
                F.sum("_q").cast("long").alias("rows_quarantined"),
            )
        )
    out = reports[0]
    for part in reports[1:]:
        out = out.unionByName(part)
    return out
