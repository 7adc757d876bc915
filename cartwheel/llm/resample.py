"""Draws documents that resemble a target text collection, by hashed word runs.

Runs of words are hashed into buckets. A bucket that is commoner in the target
texts than in the documents has a positive gain, and a document's weight is the
sum of the gains of its runs. Adding Gumbel noise to the weights and keeping the
highest sums draws documents without replacement, each with a chance in
proportion to the exponential of its weight.

Words are found by an Aho-Corasick automaton. It holds the distinct words of a
stretch of texts, each between two delimiters, so only whole words match. A match
hands over the CRC-32 and the length of its word, which are worked out once per
distinct word. The CRC of a longer run follows from those of its words, so no run is
ever put together as text. Texts are hashed once; counting and scoring read the buckets.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.text import utf8
from cartwheel.sources.ids import assign_ids

#: A-Z become a-z; ASCII characters other than letters and digits part words.
_PLAIN = bytes(
    c + 32 if 65 <= c <= 90 else c if c > 127 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256)
)
#: Bytes of text that one automaton serves; a longer text has one of its own.
STRETCH = 4_000_000
_POLYNOMIAL = 0xEDB88320


def _apply(operator: np.ndarray, crc: np.ndarray) -> np.ndarray:
    """Multiply CRCs with a bit matrix, given as what each of the 32 bits becomes."""
    out = np.zeros_like(crc)
    for bit in range(32):
        out ^= np.where((crc >> np.uint32(bit)) & np.uint32(1), operator[bit], np.uint32(0))
    return out


def _zero_byte() -> np.ndarray:
    """What a byte of zeros does to each bit of a CRC."""
    bits = np.uint32(1) << np.arange(32, dtype=np.uint32)
    for _ in range(8):
        bits = (bits >> np.uint32(1)) ^ np.where(bits & np.uint32(1), np.uint32(_POLYNOMIAL), np.uint32(0))
    return bits


def join_crcs(first: np.ndarray, second: np.ndarray, length: np.ndarray) -> np.ndarray:
    """CRC-32 of each text ``a + b`` from those of ``a`` and ``b`` and the number of bytes of ``b``."""
    crc, operator, left = first.copy(), _zero_byte(), length.astype(np.int64)
    while left.any():
        crc = np.where(left & 1, _apply(operator, crc), crc)
        operator, left = _apply(operator, operator), left >> 1
    return crc ^ second


def _word_payloads(text: bytes) -> np.ndarray:
    """CRC-32 and, above it, the length of every word of a text with delimiters at both ends."""
    words = ahocorasick.Automaton()
    for word in set(text.split()):
        words.add_word(f" {word.decode('latin-1')} ", zlib.crc32(word) | len(word) << 32)
    if not words:
        return np.zeros(0, np.int64)
    words.make_automaton()
    return np.fromiter((payload for _, payload in words.iter(text.decode("latin-1"))), np.int64)


def _stretches(texts: list[bytes]) -> Iterator[list[bytes]]:
    """Texts with plain delimiters, in stretches of at most ``STRETCH`` bytes where they allow it."""
    stretch: list[bytes] = []
    size = 0
    for text in texts:
        if stretch and size + len(text) > STRETCH:
            yield stretch
            stretch, size = [], 0
        stretch.append(text.translate(_PLAIN))
        size += len(text)
    if stretch:
        yield stretch


def run_buckets(texts: list[bytes], longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Number of words of each plain text, and text by text the buckets of all runs of 1 to ``longest`` words."""
    joined = b" " + b" ".join(texts) + b" "
    payload = _word_payloads(joined)
    letters = np.frombuffer(joined, np.uint8) != 32
    starts = np.flatnonzero(letters[1:] & ~letters[:-1]) + 1
    owner = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), starts - 1, side="right")
    word_crc = (payload & 0xFFFFFFFF).astype(np.uint32)
    found, owners = word_crc % np.uint32(buckets), owner
    if longest > 1:
        length = payload >> 32
        spaced, run = join_crcs(np.full_like(word_crc, zlib.crc32(b" ")), word_crc, length), word_crc
        for n in range(2, longest + 1):
            run = join_crcs(run[:-1], spaced[n - 1 :], length[n - 1 :] + 1)
            within = owner[n - 1 :] == owner[: len(run)]
            found = np.concatenate([found, run[within] % np.uint32(buckets)])
            owners = np.concatenate([owners, owner[: len(run)][within]])
        found = found[np.argsort(owners, kind="stable")]
    return np.bincount(owner, minlength=len(texts)), found


def _kind(buckets: int) -> type:
    return np.uint16 if buckets <= 1 << 16 else np.uint32


def hashed_runs(text: Column, longest: int, buckets: int) -> Column:
    """Number of words and the buckets of all word runs of a text, as a struct; a NULL text has none."""
    kind = pa.struct([("n_words", pa.int64()), ("runs", pa.binary())])

    def run(texts: pa.Array) -> pa.Array:
        words, runs = [], []
        for stretch in _stretches(utf8(texts)):
            number, found = run_buckets(stretch, longest, buckets)
            ends = np.cumsum(sum(np.maximum(number - n, 0) for n in range(longest)))
            words.append(number)
            runs += [part.tobytes() for part in np.split(found.astype(_kind(buckets)), ends[:-1])]
        number = np.concatenate(words) if words else []
        return pa.StructArray.from_arrays([pa.array(number, pa.int64()), pa.array(runs, pa.binary())], fields=list(kind))

    return F.arrow_udf(run, "struct<n_words: long, runs: binary>").asNondeterministic()(text.cast("string"))


def bucket_counts(hashed: DataFrame, buckets: int) -> np.ndarray:
    """How many of the ``runs`` fall into each bucket.

    Every task hands on one row per bucket at most, whatever the number of its texts.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for runs in batch.column(0):
                total += np.bincount(np.frombuffer(runs.as_buffer(), _kind(buckets)), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "runs"])

    out = np.zeros(buckets, np.int64)
    rows = hashed.select("runs").mapInArrow(count, "bucket long, runs long")
    for row in rows.groupBy("bucket").agg(F.sum("runs").alias("runs")).collect():
        out[row.bucket] = row.runs
    return out


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousand times the log ratio of each bucket's smoothed share in the target and in the documents, floored."""
    size = len(documents)
    share = (target + 1.0) * float(documents.sum() + size) / ((documents + 1.0) * float(target.sum() + size))
    return np.floor(1000 * np.log(share)).astype(np.int64)


def likeness(runs: Column, gains: np.ndarray) -> Column:
    """Sum of the gains of a text's word runs."""
    kind = _kind(len(gains))

    def run(texts: pa.Array) -> pa.Array:
        return pa.array([int(gains[np.frombuffer(x.as_buffer(), kind)].sum()) for x in texts], pa.int64())

    return F.arrow_udf(run, "long").asNondeterministic()(runs)


def resample(
    docs: DataFrame,
    target: DataFrame,
    longest: int = 2,
    buckets: int = 10_000,
    percent: int = 10,
    least_words: int = 20,
    seed: int = 2024,
) -> DataFrame:
    """Every document's likeness to the ``target`` texts, and its ``rank`` if it is drawn.

    Returns doc_id, n_features, weight, score and rank. Of the documents with
    ``least_words`` words or more, ``percent`` in a hundred are drawn, those with the
    highest scores; equal scores go by the smaller id. NULL and empty texts have no
    runs and weigh 0. Repeated rows are scored each, and alike. Rows without an id can be
    drawn and come last among equals. Other columns of ``docs`` are left out; empty
    tables give no rows. Only ``buckets`` counts reach Spark's driver.
    """
    def hashed(texts: DataFrame, *keys: str) -> DataFrame:
        found = texts.select(*keys, hashed_runs(F.col("text"), longest, buckets).alias("_h"))
        return found.select(*keys, "_h.*").checkpoint()

    documents = hashed(docs, "doc_id")
    gains = bucket_gains(bucket_counts(documents, buckets), bucket_counts(hashed(target), buckets))
    named = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    draw = F.conv(F.substring(F.sha2(named, 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((draw + 0.5) / 4294967296)))
    width = np.dtype(_kind(buckets)).itemsize
    scored = (
        documents.select(
            "doc_id",
            "n_words",
            (F.octet_length("runs") / width).cast("long").alias("n_features"),
            likeness(F.col("runs"), gains).alias("weight"),
        )
        .withColumn("score", F.col("weight") + noise)
        .checkpoint()
    )
    enough = F.col("n_words") >= least_words
    order = [F.col("score").desc(), F.col("doc_id").asc_nulls_last()]
    ranked = assign_ids(scored.where(enough), order, id_col="rank")
    drawn = F.col("rank") <= scored.where(enough).count() * percent // 100
    few = scored.where(~enough).select("*", F.lit(None).cast("long").alias("rank"))
    return ranked.unionByName(few).select(
        "doc_id", "n_features", "weight", "score", F.when(drawn, F.col("rank")).alias("rank")
    )
