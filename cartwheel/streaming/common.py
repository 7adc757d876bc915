"""Stream sources and the run-until-caught-up trigger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cartwheel.schemas import RAW_TABLES


def raw_stream(spark: SparkSession, landing_dir: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files landing in ``<landing_dir>/<table>`` with the declared schema."""
    reader = spark.readStream.schema(RAW_TABLES[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{landing_dir.rstrip('/')}/{table}")


def run(writer: DataStreamWriter, checkpoint: str, continuous: bool = False) -> StreamingQuery:
    """Start a query with its checkpoint.

    By default it processes everything that has landed and stops
    (``availableNow``), which is how a scheduled run catches up; with
    ``continuous`` it keeps running on a processing-time trigger.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    if continuous:
        query = writer.trigger(processingTime="30 seconds").start()
    else:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
    return query
