"""Exact top-k text search by BM25 with block-max pruning.

Every task indexes its part of the documents in segments: postings by word, and
for the frequent words the largest weight in each block of documents. As in
block-max WAND, the sum of a query's largest weights bounds every score in a
block, and a block whose bound can't reach the query's k-th best score so far is
skipped. Weights rest on statistics of the whole table, so the best of all tasks'
results are the best of all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.llm.text import lower_words, utf8

#: Queries that are searched for together, and those that a block of documents is scored for at a time.
QUERY_BLOCK, QUERY_ROWS = 32768, 4096
#: Parts in which a block of queries is fetched.
QUERY_PARTS = 16
#: Documents of a segment and of a block, and the number of frequent words.
SEGMENT, BLOCK, FREQUENT = 2048, 64, 768
#: Sums of FREQUENT positive weights in single precision are off by less than this share.
SINGLE = 1e-4
DIGITS = 6
#: Results of a task; ``query`` is the number of the query's row in its block.
FOUND = "query_id long, query long, doc_id long, score double"


@dataclass(frozen=True)
class Group:
    """Up to QUERY_ROWS queries as sets of words. ``dense`` marks their frequent words, in columns 0 to
    FREQUENT. Those that hold word ``w`` among the others are ``holders[first[w]:first[w + 1]]``."""

    ids: np.ndarray
    dense: np.ndarray
    first: np.ndarray
    holders: np.ndarray


@dataclass(frozen=True)
class Queries:
    """Queries in groups, with the numbers and weights of their words and the documents' average length."""

    groups: list[Group]
    words: dict[bytes, int]
    idf: np.ndarray
    average: float


def _documents(batch: pa.RecordBatch, words: dict[bytes, int]) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Numbers of the query words in each document, how often they occur, and its length."""
    get = words.get
    for data in utf8(batch.column(1)):
        found = lower_words(data)
        number, times = np.unique(np.array([get(w, -1) for w in found], dtype=np.int64), return_counts=True)
        known = number >= 0
        yield number[known], times[known], len(found)


def _statistics(docs: DataFrame, words) -> tuple[np.ndarray, int, int]:
    """Documents that hold each query word, all documents and all their words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(len(words.value) + 2, dtype=np.int64)
        for batch in batches:
            for number, _, length in _documents(batch, words.value):
                held[number] += 1
                held[-2:] += (1, length)
        used = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(held[used])], names=["word", "n"])

    rows = docs.mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).toPandas()
    held = np.zeros(len(words.value) + 2, dtype=np.int64)
    held[rows["word"].to_numpy(dtype=np.int64)] = rows["n"].to_numpy(dtype=np.int64)
    return held[:-2], int(held[-2]), int(held[-1])


def _prepare(asked: list, words: dict[bytes, int], held: np.ndarray, n: int, length: int) -> Queries:
    """Number the words from the most frequent on and lay out the queries by word."""
    order = np.argsort(-held, kind="stable")
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    groups = []
    for low in range(0, len(asked), QUERY_ROWS):
        ids, sets = zip(*asked[low : low + QUERY_ROWS])
        query = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        word = place[np.concatenate(sets)]
        common = word < FREQUENT
        dense = np.zeros((len(sets), FREQUENT), dtype=np.float32)
        dense[query[common], word[common]] = 1
        query, word = query[~common], word[~common]
        first = np.concatenate([[0], np.cumsum(np.bincount(word, minlength=len(order)))])
        holders = query[np.argsort(word, kind="stable")]
        groups.append(Group(np.array(ids, dtype=np.int64), dense, first.astype(np.int32), holders.astype(np.int32)))
    held = held[order]
    return Queries(
        groups,
        {w: int(place[i]) for w, i in words.items()},
        np.log(1 + (n - held + 0.5) / (held + 0.5)),
        max(length / max(n, 1), 1.0),
    )


class Best:
    """The ``k`` best documents of each query so far; of equal scores, the smaller ids."""

    def __init__(self, queries: int, k: int) -> None:
        self.k = k
        self.bar = np.zeros(queries)
        self.query, self.doc = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        self.score = np.zeros(0)

    def add(self, query: np.ndarray, doc: np.ndarray, score: np.ndarray) -> None:
        """Take in scored documents and raise the bar of queries that have ``k``."""
        found = np.zeros(len(self.bar), dtype=bool)
        found[query] = True
        old = found[self.query]
        rest = self.query[~old], self.doc[~old], self.score[~old]
        query, doc, score = (
            np.concatenate(x) for x in ((self.query[old], query), (self.doc[old], doc), (self.score[old], score))
        )
        order = np.lexsort((doc, -score, query))
        query, doc, score = query[order], doc[order], score[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        top = rank < self.k
        self.query, self.doc, self.score = (
            np.concatenate(x) for x in zip(rest, (query[top], doc[top], score[top]))
        )
        full = rank == self.k - 1
        self.bar[query[full]] = score[full]


def search_segment(
    ids: np.ndarray, docs: list[tuple[np.ndarray, np.ndarray, int]], queries: Queries, best: list[Best], k1: float, b: float
) -> int:
    """Score a segment for all queries and keep the best of each group. Returns how many (query, block) pairs were skipped."""
    lengths = np.array([n for _, _, n in docs])
    word = np.concatenate([w for w, _, _ in docs])
    doc = np.repeat(np.arange(len(docs)), [len(w) for w, _, _ in docs])
    times = np.concatenate([t for _, t, _ in docs])
    weight = queries.idf[word] * times * (k1 + 1) / (times + k1 * (1 - b + b * lengths[doc] / queries.average))
    common = word < FREQUENT
    dense = np.zeros((len(docs), FREQUENT))
    dense[doc[common], word[common]] = weight[common]
    # Like documents share blocks, so bounds are tight: order them along their main difference.
    axis = np.ones(FREQUENT)
    middle = dense - dense.mean(axis=0)
    for _ in range(4):
        axis = middle.T @ (middle @ axis)
        axis /= max(np.linalg.norm(axis), 1e-9)
    order = np.argsort(middle @ axis)
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    dense, ids = dense[order], ids[order]
    single = dense.astype(np.float32)
    starts = np.arange(0, len(docs), BLOCK)
    largest = np.maximum.reduceat(single, starts, axis=0)
    word, doc, weight = word[~common], place[doc[~common]], weight[~common]
    sort = np.argsort(doc, kind="stable")
    word, doc, weight = word[sort], doc[sort], weight[sort]
    begins, ends = np.searchsorted(doc, starts), np.searchsorted(doc, starts + BLOCK)
    skipped = 0
    for group, top in zip(queries.groups, best):
        frequent = largest @ group.dense.T * (1 + SINGLE)
        for at in np.argsort(-frequent.max(axis=1)):
            start, block, own = starts[at], slice(starts[at], starts[at] + BLOCK), slice(begins[at], ends[at])
            rare = _rare_scores(group, word[own], doc[own] - start, weight[own], len(ids[block]))
            live = np.flatnonzero(frequent[at] + rare.max(axis=0) > np.maximum(top.bar - 10.0**-DIGITS, 0))
            skipped += len(group.ids) - len(live)
            # Single precision finds the queries whose bar is in reach; only their scores are worked out in full.
            about = single[block] @ group.dense[live].T * (1 + SINGLE) + rare[:, live]
            live = live[about.max(axis=0) > top.bar[live] - 10.0**-DIGITS]
            if not len(live):
                continue
            found = np.round(dense[block] @ group.dense[live].T.astype(np.float64) + rare[:, live], DIGITS)
            hit, query = np.nonzero((found >= top.bar[live]) & (found > 0))
            top.add(live[query], ids[block][hit], found[hit, query])
    return skipped


def _rare_scores(group: Group, word: np.ndarray, doc: np.ndarray, weight: np.ndarray, docs: int) -> np.ndarray:
    """What the less frequent words add to each score of a block, from their postings; a row per document."""
    rows = len(group.ids)
    first = group.first[word]
    number = group.first[word + 1] - first
    ends = np.cumsum(number)
    at = np.arange(ends[-1] if len(ends) else 0)
    at += np.repeat(first - (ends - number), number)
    cell = np.repeat(doc * rows, number)
    cell += group.holders[at]
    return np.bincount(cell, np.repeat(weight, number), minlength=docs * rows).reshape(docs, rows)


def search(docs: DataFrame, queries: DataFrame, k: int = 10, k1: float = 1.2, b: float = 0.75) -> DataFrame:
    """The ``k`` best of ``docs`` for each of ``queries``; both have ``doc_id`` and ``text``.

    Returns ``query_id``, ``rank`` from 1, ``doc_id`` and ``score``, rounded to six
    digits; of equal scores the smaller id is better. A query is the set of words
    of its whole text. Queries are searched for in blocks of bounded size, each
    against all documents.

    Documents that share no word with a query are never results, so NULL and
    empty texts neither find nor are found. Rows with a NULL id are left out.
    Repeated rows are results of their own, and queries of their own: each has its
    ranks from 1, under the id that they share. An empty table gives no rows.
    """
    spark = docs.sparkSession
    texts = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    asked = queries.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    parts = -(-asked.count() // QUERY_BLOCK)
    results = [
        _search_block(texts, asked.where(F.pmod(F.xxhash64("doc_id"), F.lit(parts)) == part), k, k1, b)
        .withColumn("part", F.lit(part))
        for part in range(parts)
    ]
    none = spark.createDataFrame([], f"{FOUND}, part int")
    best = Window.partitionBy("query_id", "part", "query").orderBy(F.desc("score"), "doc_id")
    return (
        reduce(DataFrame.union, results, none)
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "doc_id", "score")
    )


def _search_block(docs: DataFrame, asked: DataFrame, k: int, k1: float, b: float) -> DataFrame:
    """The best of every task for one block of queries."""
    texts, numbers = [], {}
    # Picked from the table by all tasks at once, then fetched in few parts.
    for row in asked.repartition(QUERY_PARTS).toLocalIterator():
        found = dict.fromkeys(lower_words((row.text or "").encode()))
        texts.append((row.doc_id, np.array([numbers.setdefault(w, len(numbers)) for w in found], dtype=np.int32)))
    if not numbers:
        return docs.sparkSession.createDataFrame([], FOUND)
    context = docs.sparkSession.sparkContext
    held, n, length = _statistics(docs, context.broadcast(numbers))
    prepared = context.broadcast(_prepare(texts, numbers, held, n, length))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = prepared.value
        best = [Best(len(group.ids), k) for group in queries.groups]
        for batch in batches:
            for low in range(0, batch.num_rows, SEGMENT):
                part = batch.slice(low, SEGMENT)
                search_segment(
                    part.column(0).to_numpy(), list(_documents(part, queries.words)), queries, best, k1, b
                )
        for i, (group, top) in enumerate(zip(queries.groups, best)):
            yield pa.RecordBatch.from_arrays(
                [pa.array(group.ids[top.query]), pa.array(top.query + i * QUERY_ROWS), pa.array(top.doc), pa.array(top.score)],
                names=["query_id", "query", "doc_id", "score"],
            )

    return docs.mapInArrow(run, FOUND)
