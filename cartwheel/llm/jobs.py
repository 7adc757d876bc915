"""Corpus queries: each takes a session and a folder of Parquet tables.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels``
(doc_id, quality, toxic), ``pages`` (page_id, url, html) and ``benchmark`` (text).
Vocabulary files are looked for in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.collocations import collocations
from cartwheel.llm.extract import extract_main_text, fit_weights, main_text_of
from cartwheel.llm.fertility import apply_fertility_rules
from cartwheel.llm.hmm import score_texts
from cartwheel.llm.language import fit_words, identify_languages
from cartwheel.llm.packing import pack_documents, piece_digests
from cartwheel.llm.resample import resample
from cartwheel.llm.search import search
from cartwheel.llm.simhash import near_duplicates
from cartwheel.llm.subwords import encode_documents
from cartwheel.llm.text import tokenizer_path
from cartwheel.llm.toxicity import fit_severity, grade_toxicity, labelled_sample
from cartwheel.llm.urls import host_of, judge_urls
from cartwheel.runtime import new_run_dir


#: Hosts and paths that crawls may use, and those that they leave out.
URL_RULES = [
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
]


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as training sequences of at most 2048 tokens, one row per piece."""
    docs = _table(spark, tables_dir, "documents")
    return piece_digests(pack_documents(docs, tokenizer_path("byte_bpe_50k.json")))


def toxicity_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected severity of every document, and whether it is rejected as toxic."""
    docs = _table(spark, tables_dir, "documents")
    model = fit_severity(labelled_sample(docs, _table(spark, tables_dir, "labels")))
    return grade_toxicity(docs.select("doc_id", "text"), model).drop("text")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest id among its near duplicates."""
    return near_duplicates(_table(spark, tables_dir, "documents"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, tokenizer fertility and the keep-or-reject verdict of every document."""
    docs = _table(spark, tables_dir, "documents")
    measured = apply_fertility_rules(
        docs,
        tokenizer_path("piece_bpe_32k.model"),
        new_run_dir(spark, "fertility"),
        carry=["doc_id"],
    )
    return measured.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "chars_per_token",
        "byte_share",
        "entropy",
    )


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, and the longest rule that says so."""
    rules = spark.createDataFrame(URL_RULES, "verdict string, rule string")
    return judge_urls(_table(spark, tables_dir, "pages"), rules)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page and its length in code points."""
    pages = _table(spark, tables_dir, "pages")
    return extract_main_text(pages, fit_weights(pages)).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def text_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's log10 likelihood under a hidden Markov model of the others."""
    return score_texts(_table(spark, tables_dir, "documents"), new_run_dir(spark, "likelihood"))


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document and every page.

    A document's source stands for its host, and its ``lang`` column is what it
    declares. A page declares the ``lang`` of its markup, and its main text is
    read. Rows of documents have a ``doc_id``, rows of pages a ``page_id``.
    """
    docs, pages = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "pages")
    none = F.lit(None).cast("long")
    texts = docs.select(
        "doc_id", none.alias("page_id"), "text", F.col("lang").alias("declared"), F.col("source").alias("host")
    )
    markup = F.regexp_extract("html", r"(?is)<html[^>]*\slang\s*=\s*[\"']?([a-z]+)", 1)
    text = main_text_of(F.col("html"), fit_weights(pages))
    texts = texts.union(pages.select(none, "page_id", text, markup, host_of(F.col("url"))))
    return identify_languages(texts, fit_words(docs), ["doc_id", "page_id"])


def subword_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and CRC-32 of every document's subword ids, and whether they decode to its text."""
    docs = _table(spark, tables_dir, "documents")
    encoded = encode_documents(docs, tokenizer_path("piece_bpe_32k.model"))
    return encoded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("token_ids").alias("ids_crc32"),
        F.col("exact").alias("round_trip"),
    )


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best matches by BM25 for every hundredth document, among all documents."""
    docs = _table(spark, tables_dir, "documents")
    return search(docs, docs.where("doc_id % 100 = 0"))


def target_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Likeness of every document to the benchmark texts, and the tenth of them that is drawn by it."""
    return resample(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"), longest=1)


def strongest_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language's documents whose words stand together most beyond chance."""
    return collocations(_table(spark, tables_dir, "documents"))
