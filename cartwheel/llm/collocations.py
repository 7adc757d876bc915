"""Finds phrases whose words stand together far more often than by chance.

Counting follows the layout of external n-gram estimation. For every word the
stretch of text that starts there, up to the longest phrase, is written once, and
the stretches are put in order. All phrases that start alike are then
neighbours, so one pass over the sorted stream counts phrases of every length at
once, and a frequent one may span many tasks. What is left, the frequent phrases,
is kept in the order of their first and of their last words; merge joins of these
streams give the counts of a phrase's parts and of the phrases that extend it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cartwheel.llm.text import utf8

#: Ends of pieces become line feeds, a tab a space, and A-Z become a-z.
_PLAIN = bytes(10 if c in b".,;:!?\n\v\f\r" else 32 if c == 9 else c + 32 if 65 <= c <= 90 else c for c in range(256))
#: Bytes of text whose equal stretches are put together before they are sorted, and of the sorted stream counted at a time.
TEXT_AT_ONCE, STREAM_AT_ONCE = 4_000_000, 24_000_000
#: Parts into which the phrases of each language are dealt to learn its number of words.
SHARES = 64


def stretches(texts: list[bytes], longest: int) -> pa.Array:
    """For every word of the texts, it and the words after it in its piece, up to ``longest``.

    Each word is followed by one space, so phrases that start with the same words are
    those that start with the same bytes.
    """
    plain = b"\n".join(texts).translate(_PLAIN)
    raw = np.frombuffer(b"\n" + plain, np.uint8)
    blank = (raw == 32) | (raw == 10)
    starts = np.flatnonzero(~blank[1:] & blank[:-1])
    if not len(starts):
        return pa.array([], pa.binary())
    words = b" ".join(plain.split()) + b" "
    edges = np.concatenate([[0], np.flatnonzero(np.frombuffer(words, np.uint8) == 32) + 1])
    piece = np.cumsum(raw == 10)[starts]
    new = np.flatnonzero(np.diff(piece)) + 1
    piece_end = np.repeat(np.append(new, len(piece)), np.diff(np.concatenate([[0], new, [len(piece)]])))
    last = np.minimum(np.arange(len(piece)) + longest, piece_end)
    return pa.array([words[a:b] for a, b in zip(edges[:-1].tolist(), edges[last].tolist())], pa.binary())


def _write_stretches(longest: int):
    def write(lang: str, texts: list[bytes]) -> pa.RecordBatch:
        found = stretches(texts, longest).cast(pa.string()).value_counts()
        langs = pa.array([lang], pa.string()).take(pa.array(np.zeros(len(found), np.int32)))
        return pa.RecordBatch.from_arrays([found.field(0), langs, found.field(1)], ["stretch", "lang", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[str, list[bytes]] = {}
        size = 0
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), utf8(batch.column(1))):
                waiting.setdefault(lang, []).append(text)
                size += len(text) + 1
                if size > TEXT_AT_ONCE:
                    yield from (write(*item) for item in waiting.items())
                    waiting, size = {}, 0
        yield from (write(*item) for item in waiting.items())

    return run


def prefix_counts(lang: pa.Array, stretch: pa.Array, n: np.ndarray, longest: int, least: int) -> pa.RecordBatch:
    """Count the first 0 to ``longest`` words of stretches that stand in order.

    A count below ``least`` is left out if it is certain to be whole, which it is
    unless it includes the first or last stretch of its language.
    """
    langs = lang.dictionary_encode()
    code = langs.indices.to_numpy(zero_copy_only=False)
    order = np.argsort(code, kind="stable")
    offsets = np.frombuffer(stretch.buffers()[1], np.int32)[stretch.offset :][: len(stretch) + 1]
    data = np.frombuffer(stretch.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    ends = np.concatenate([[0], np.flatnonzero(data == 32) + 1])
    words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data)])
    word = words.dictionary_encode().indices.to_numpy(zero_copy_only=False)
    sizes = np.diff(np.searchsorted(ends, offsets - offsets[0]))
    first = np.cumsum(sizes) - sizes
    code, n, sizes, first = code[order], n[order], sizes[order], first[order]
    new = np.concatenate([[True], code[1:] != code[:-1]])
    runs = np.append(np.flatnonzero(new), len(code))
    out: list[tuple[str, int, bytes, int]] = []
    for k in range(longest + 1):
        if k:
            at = np.where(sizes >= k, word[np.minimum(first + k - 1, len(word) - 1)], -1)
            new = new | np.concatenate([[True], at[1:] != at[:-1]])
        groups = np.flatnonzero(new)
        total = np.add.reduceat(n, groups)
        open_ended = np.zeros(len(groups), bool)
        open_ended[np.searchsorted(groups, runs[:-1])] = True
        open_ended[np.searchsorted(groups, runs[1:] - 1, side="right") - 1] = True
        for g in np.flatnonzero((sizes[groups] >= k) & (open_ended | (total >= least))):
            row = groups[g]
            phrase = data[ends[first[row]] : ends[first[row] + k]].tobytes()[:-1]
            out.append((langs.dictionary[int(code[row])].as_py(), k, phrase, int(total[g])))
    names = ["lang", "size", "phrase", "n"]
    columns = zip(*out) if out else [[]] * 4
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(columns, [pa.string(), pa.int32(), pa.binary(), pa.int64()])], names
    )


def _count_prefixes(longest: int, least: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            waiting.append(batch)
            size += batch.nbytes
            if size >= STREAM_AT_ONCE:
                yield count(waiting)
                waiting, size = [], 0
        if waiting:
            yield count(waiting)

    def count(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(batches).combine_chunks()
        stretch, lang, n = (column.chunk(0) for column in table.columns)
        return prefix_counts(lang, stretch, n.to_numpy(), longest, least)

    return run


def phrase_counts(docs: DataFrame, longest: int, least: int) -> DataFrame:
    """Exact counts of all phrases of 1 to ``longest`` words found ``least`` times or more, by language.

    Returns lang, size, phrase and n. The row of size 0 counts all words of a language.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")), F.col("text").cast("string"))
    written = texts.mapInArrow(_write_stretches(longest), "stretch string, lang string, n long")
    in_order = written.repartitionByRange("stretch", "lang").sortWithinPartitions("stretch", "lang")
    parts = in_order.mapInArrow(_count_prefixes(longest, least), "lang string, size int, phrase binary, n long")
    counts = parts.groupBy("lang", "size", F.col("phrase").cast("string").alias("phrase")).agg(F.sum("n").alias("n"))
    return counts.where((F.col("n") >= least) | (F.col("size") == 0))


def _exact(count: str) -> Column:
    return F.col(count).cast("decimal(17,0)")


def collocations(
    docs: DataFrame, longest: int = 5, least: int = 100, most: int = 2000, covered_percent: int = 100
) -> DataFrame:
    """Each language's ``most`` strongest phrases of 2 to ``longest`` words.

    ``docs`` has text and lang; a NULL lang is ``und``, a NULL or empty text has no
    words, and repeated rows count each time. Other columns are ignored. Words are
    parted by spaces and tabs, and phrases never go past ``. , ; : ! ?`` or the end of a line.

    A phrase found ``a`` times that is cut in two parts, found ``l`` and ``r`` times,
    scores ``1000 a n / (l r)``, rounded down, where ``n`` counts all words of its
    language. Its lowest cut counts, the earliest among equals. Phrases of which
    ``covered_percent`` in a hundred or more lie within one longer phrase are left out.
    Equal scores go by ``a``, then by phrase. No rows give no phrases.
    """
    counts = phrase_counts(docs, longest, least).checkpoint()
    words, size = F.split("phrase", " "), F.col("size")
    phrases = counts.where(size >= 2).select("lang", "phrase", "size", F.col("n").alias("a"), words.alias("words"))

    cut = F.col("cut")
    part = lambda start, length: F.array_join(F.slice("words", start, length), " ")
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), size - 1)).alias("cut")).select(
        "lang", "phrase", "a", "cut", part(F.lit(1), cut).alias("left"), part(cut + 1, size - cut).alias("right")
    )
    by_start = counts.where(size > 0).select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")).hint("merge")
    by_end = counts.where(size > 0).select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")).hint("merge")
    # A language with most of the phrases is dealt out to several tasks.
    share = F.pmod(F.xxhash64("phrase"), F.lit(SHARES))
    totals = counts.where(size == 0).select("lang", "n", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))).alias("share"))
    score = F.expr("thousand_a_n div l_r")
    scored = (
        cuts.join(by_start, ["lang", "left"])
        .join(by_end, ["lang", "right"])
        .withColumn("share", share)
        .join(totals, ["lang", "share"])
        .withColumn("thousand_a_n", F.lit(1000).cast("decimal(4,0)") * _exact("a") * _exact("n"))
        .withColumn("l_r", _exact("l") * _exact("r"))
        .groupBy("lang", "phrase")
        .agg(F.min(F.struct(score.alias("score"), "cut", "a", "l", "r", "n")).alias("best"))
        .select("lang", "phrase", "best.*")
    )

    # Whatever lies within a longer phrase also lies within one that is a single word longer.
    longer = (
        phrases.where(size > 2)
        .select("lang", F.explode(F.array(part(F.lit(1), size - 1), part(F.lit(2), size - 1))).alias("phrase"), "a")
        .groupBy("lang", "phrase")
        .agg(F.max("a").alias("extended"))
        .hint("merge")
    )
    covered = F.coalesce(100 * F.col("extended") >= covered_percent * F.col("a"), F.lit(False))
    best_first = Window.partitionBy("lang").orderBy(F.col("score").desc(), F.col("a").desc(), "phrase")
    return (
        scored.join(longer, ["lang", "phrase"], "left")
        .where(~covered)
        .withColumn("rank", F.row_number().over(best_first))
        .where(F.col("rank") <= most)
        .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
    )
