"""Near-duplicate documents by SimHash and covering locality-sensitive hashing.

A text's fingerprint is the bitwise majority over the hashes of its word
shingles. Two fingerprints are linked if they differ in few bits. To find the
links, every bit position gets a vector of ``radius + 1`` bits, and each
non-zero vector ``v`` gives a mask of the positions whose vector has an odd
product with ``v``. For any ``radius`` positions some ``v`` is orthogonal to all
of theirs, so two fingerprints that differ only there agree under that mask:
every pair within the radius meets in at least one of the 2^(radius+1) - 1
tables, and none is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.text import lower_words, utf8
from cartwheel.operators.components import connected_components

BITS = 64
#: Fingerprints of one table's bucket that a task compares in memory; larger buckets are
#: linked through the points between their fingerprints instead.
BUCKET_IN_MEMORY = 100_000


def fingerprint(data: bytes, width: int = 4, seed: int = 42) -> int:
    """Majority bits of the XXH64 values of a UTF-8 text's word shingles; 0 without words."""
    words = lower_words(data)
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    width = min(width, len(words))
    starts = [0, *ends[: len(words) - width].tolist()]
    stops = (ends[width - 1 :] - 1).tolist()
    digest, ones = xxhash.xxh64_digest, np.zeros(BITS, dtype=np.int64)
    for lo in range(0, len(starts), 50_000):
        block = b"".join(
            [digest(joined[a:b], seed) for a, b in zip(starts[lo : lo + 50_000], stops[lo : lo + 50_000])]
        )
        bits = np.unpackbits(np.frombuffer(block, dtype=np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(starts)).tobytes(), "big")


def fingerprints(docs: DataFrame, width: int = 4, seed: int = 42) -> DataFrame:
    """``doc_id`` and ``bits`` (the fingerprint as a signed long) of every text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(x, width, seed) for x in utf8(batch.column(1))], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(found.view(np.int64))], names=["doc_id", "bits"]
            )

    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")
    ).mapInArrow(run, "doc_id long, bits long")


def covering_masks(radius: int) -> list[int]:
    """Masks of which at least one spares any ``radius`` of the 64 bit positions."""
    size = radius + 1
    vectors = [1 + i % (2**size - 1) for i in range(BITS)]
    return [
        sum(1 << i for i, m in enumerate(vectors) if (m & v).bit_count() % 2)
        for v in range(1, 2**size)
    ]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def linked_in_bucket(bits: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links (positions a, b) that connect all fingerprints of a bucket within the radius.

    Grows one component at a time and compares its members only with those that
    no component holds yet, so a bucket of near copies takes few comparisons and
    gives one link per fingerprint, not one per pair.
    """
    left = np.arange(len(bits))
    while len(left):
        queue, left = [int(left[0])], left[1:]
        while queue and len(left):
            at = queue.pop()
            near = np.bitwise_count(bits[left] ^ bits[at]) <= radius
            if near.any():
                found, left = left[near], left[~near]
                yield np.full(len(found), at), found
                queue.extend(found.tolist())


def near_links(nodes: DataFrame, radius: int = 4, in_memory: int = BUCKET_IN_MEMORY) -> DataFrame:
    """Links ``a``, ``b`` that connect the nodes whose ``bits`` differ in ``radius`` bits or fewer.

    ``nodes`` has one row per distinct fingerprint: ``node`` and ``bits``. Not
    every linked pair is returned, but every pair is connected through links.
    """
    tables = F.array(
        *(
            F.xxhash64(F.lit(t), F.col("bits").bitwiseAND(F.lit(_signed(mask)).cast("long")))
            for t, mask in enumerate(covering_masks(radius))
        )
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.zeros((0, 3), dtype=np.int64)
        crowd = False

        def out(a: np.ndarray, b: np.ndarray, bits: np.ndarray | None = None) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(a), pa.array(b), pa.array(bits) if bits is not None else pa.nulls(len(a), pa.int64())],
                names=["a", "b", "bits"],
            )

        def whole(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
            """Links within complete buckets."""
            if len(rows) < 2:
                return
            bits, node = rows[:, 1].view(np.uint64), rows[:, 2]
            first = np.flatnonzero(np.r_[True, rows[1:, 0] != rows[:-1, 0]])
            sizes = np.diff(np.r_[first, len(rows)])
            pairs = first[sizes == 2]
            pairs = pairs[np.bitwise_count(bits[pairs] ^ bits[pairs + 1]) <= radius]
            a, b = [node[pairs]], [node[pairs + 1]]
            for at, n in zip(first[sizes > 2].tolist(), sizes[sizes > 2].tolist()):
                for x, y in linked_in_bucket(bits[at : at + n], radius):
                    a.append(node[at + x])
                    b.append(node[at + y])
            yield out(np.concatenate(a), np.concatenate(b))

        for batch in batches:
            new = np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns], axis=1)
            rows = np.concatenate([rest, new])
            last = int(np.searchsorted(rows[:, 0], rows[-1, 0]))
            if crowd and last:
                end = int(np.searchsorted(rows[:, 0], rows[0, 0], side="right"))
                yield out(rows[:end, 2], rows[:end, 2], rows[:end, 1])
                rows, last, crowd = rows[end:], last - end, False
            yield from whole(rows[:last])
            rest = rows[last:]
            if len(rest) > in_memory or crowd:
                crowd = True
                yield out(rest[:-1, 2], rest[:-1, 2], rest[:-1, 1])
                rest = rest[-1:]
        if crowd:
            yield out(rest[:, 2], rest[:, 2], rest[:, 1])
        else:
            yield from whole(rest)

    found = (
        nodes.select(F.explode(tables).alias("key"), "bits", "node")
        .repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(run, "a long, b long, bits long")
        .checkpoint()
    )
    links = found.where("bits IS NULL").select("a", "b")
    crowded = found.where("bits IS NOT NULL").select(F.col("a").alias("node"), "bits").distinct()
    if crowded.isEmpty():
        return links
    return links.union(_links_by_midpoints(crowded, radius))


def _links_by_midpoints(nodes: DataFrame, radius: int) -> DataFrame:
    """The same links in linear work: within ``radius`` bits, two fingerprints have a midpoint.

    Each fingerprint names every point within half the radius of it (rounded
    down, and up); all that name a point are linked to the smallest of them.
    """
    near, far = radius // 2, radius - radius // 2
    ball = [sum(1 << i for i in c) for n in range(far + 1) for c in combinations(range(BITS), n)]
    flips = F.array(*(F.lit(_signed(x)).cast("long") for x in ball))
    steps = nodes.select("node", "bits", F.explode(flips).alias("flip")).select(
        "node",
        F.col("bits").bitwiseXOR(F.col("flip")).alias("point"),
        (F.bit_count("flip") <= near).alias("near"),
    )
    least = steps.where("near").groupBy("point").agg(F.min("node").alias("least"))
    return (
        steps.join(least, "point")
        .where("node != least")
        .select(F.col("node").alias("a"), F.col("least").alias("b"))
        .distinct()
    )


def near_duplicates(docs: DataFrame, width: int = 4, radius: int = 4, seed: int = 42) -> DataFrame:
    """Component of near duplicates of every document.

    ``docs`` needs ``doc_id`` and ``text``. Returns one row per row of ``docs``:
    ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``, the
    smallest ``doc_id`` reachable over links of at most ``radius`` differing
    bits. Equal fingerprints are one node, so large groups of copies cost no
    comparisons.

    A NULL or empty text has fingerprint zero and is linked like any other. A
    NULL ``doc_id`` gets the component of its fingerprint, or NULL if no
    document there has an id. Repeated ids and rows are kept. An empty table
    gives no rows.
    """
    marked = fingerprints(docs, width, seed).checkpoint()
    nodes = marked.groupBy("bits").agg(F.min("doc_id").alias("node"))
    named = nodes.where("node IS NOT NULL")
    roots = connected_components(near_links(named, radius))
    labels = nodes.join(roots, "node", "left").select(
        "bits", F.coalesce("root", "node").alias("component_id")
    )
    return marked.join(labels, "bits").select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id"
    )
