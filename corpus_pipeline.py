"""Turn raw documents into packed training sequences.

``STAGES`` are applied in order. Each takes the session, the documents that the
stage before it kept and the folder of the raw tables; all but the last return
documents with their columns unchanged. ``run`` writes every stage's result as
Parquet into the cluster's shared folder, so a lost executor or a failed stage
never repeats the earlier ones.

    python corpus_pipeline.py /data/corpus/tables /data/corpus/packed
"""

from __future__ import annotations

import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.fertility import apply_fertility_rules
from cartwheel.llm.packing import pack_documents
from cartwheel.llm.simhash import near_duplicates
from cartwheel.llm.text import tokenizer_path
from cartwheel.llm.toxicity import fit_severity, grade_toxicity, labelled_sample
from cartwheel.runtime import build_session, new_run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the severity model, fitted to the labelled ones, does not call toxic.

    Texts that are NULL or empty have no toxic words and stay; repeated rows are judged alike.
    """
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    model = fit_severity(labelled_sample(docs, labels))
    return grade_toxicity(docs, model).where("NOT toxic").select(docs.columns)


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the length, repetition and tokenizer fertility rules.

    Texts that are NULL or empty are too short and go; repeated rows are judged alike.
    """
    judged = apply_fertility_rules(
        docs, tokenizer_path("piece_bpe_32k.model"), new_run_dir(spark, "fertility")
    )
    return judged.where("kept").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of every group of near duplicates.

    Groups are formed by text alone: of rows that share an id, or have none, only near
    copies are dropped. Rows without an id are kept last, and NULL and empty texts
    are copies of one another.
    """
    path = new_run_dir(spark, "numbered")
    docs.withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    rows = spark.read.parquet(path)
    groups = near_duplicates(rows.select(F.col("row").alias("doc_id"), "text")).select(
        F.col("doc_id").alias("row"), "component_id"
    )
    place = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    kept = rows.select("row", "doc_id").join(groups, "row").groupBy("component_id").agg(F.min(place)["row"].alias("row"))
    return rows.join(kept, "row", "left_semi").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Training sequences of at most 2048 tokens, one row per piece of a document.

    Every row is packed, repeated ones too; a NULL or empty text is a single end token.
    """
    return pack_documents(docs, tokenizer_path("byte_bpe_50k.json"))


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
STAGES: list[tuple[str, Stage]] = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the packed pieces."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    folder = new_run_dir(spark, "corpus")
    for step, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{step}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    run(build_session("corpus"), sys.argv[1]).write.parquet(sys.argv[2])
