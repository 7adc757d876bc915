"""Importance resampling against a plain Python version."""

import collections
import hashlib
import math
import re
import zlib

import numpy as np
import pytest

from cartwheel.llm.resample import join_crcs, resample

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
# Made-up texts with odd characters, repeats and no content.
TEXTS = [None, "", " ,;", "Solve x2 for the Éclair é; x2 = 3", "naïve 日本語 text_with_marks", "a\x00b\x7fC", "the " * 40, "w" * 3000]
TEXTS += [f"the quick fox {i} jumps over {i % 3} lazy dogs and then solves for x in the sum of all terms, twice {i}" for i in range(60)]
TARGET = ["Solve for x in the equation", "the sum of all terms", None]


def _runs(text, longest):
    plain = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = WORD.findall(plain)
    return len(words), [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def _plain_version(rows, longest, buckets, percent):
    count = lambda texts: collections.Counter(zlib.crc32(r.encode()) % buckets for t in texts for r in _runs(t, longest)[1])
    source, wanted = count(t for _, t in rows), count(TARGET)
    s_all, t_all = sum(source.values()), sum(wanted.values())
    out = []
    for doc_id, text in rows:
        n_words, runs = _runs(text, longest)
        weight = 0
        for run in runs:
            b = zlib.crc32(run.encode()) % buckets
            weight += math.floor(1000 * math.log((wanted[b] + 1) * (s_all + buckets) / ((source[b] + 1) * (t_all + buckets))))
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        out.append([doc_id, len(runs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), n_words])
    best = sorted((r for r in out if r[4] >= 20), key=lambda r: (-r[3], r[0]))
    rank = {r[0]: i + 1 for i, r in enumerate(best[: percent * len(best) // 100])}
    return {tuple(r[:4]) + (rank.get(r[0]),) for r in out}


@pytest.mark.parametrize("longest, buckets", [(1, 10_000), (3, 97), (2, 100_000)])
def test_equals_plain_version(spark, longest, buckets):
    rows = list(enumerate(TEXTS))
    docs = spark.createDataFrame([(i, t, 9, 9) for i, t in rows], "doc_id long, text string, rank int, weight int")
    target = spark.createDataFrame([(t,) for t in TARGET], "text string")
    got = resample(docs, target, longest, buckets, percent=30)
    assert {tuple(r) for r in got.collect()} == _plain_version(rows, longest, buckets, 30)


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    long_text = "some words that are said again " * 5
    docs = spark.createDataFrame([(1, long_text), (1, long_text), (None, long_text), (2, None)], "doc_id long, text string")
    target = spark.createDataFrame([], "text string")
    got = resample(docs, target, percent=100).collect()
    assert sorted(r.rank for r in got if r.rank) == [1, 2, 3]
    assert len({r.score for r in got if r.doc_id == 1}) == 1
    assert resample(docs.limit(0), target).count() == 0


def test_crcs_of_joined_texts():
    pairs = [(b"a", b""), (b"", b"bc"), (b"one", b" two"), (b"x" * 999, b"y" * 70_000)]
    got = join_crcs(
        np.array([zlib.crc32(a) for a, _ in pairs], np.uint32),
        np.array([zlib.crc32(b) for _, b in pairs], np.uint32),
        np.array([len(b) for _, b in pairs]),
    )
    assert got.tolist() == [zlib.crc32(a + b) for a, b in pairs]
