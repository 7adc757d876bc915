"""Phrase mining against a plain Python version."""

import collections
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from cartwheel.llm.collocations import collocations, phrase_counts, prefix_counts, stretches


def _plain_counts(rows, longest):
    counts, totals = collections.Counter(), collections.Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        plain = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", plain):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for n in range(1, longest + 1):
                counts.update((lang, *words[i : i + n]) for i in range(len(words) - n + 1))
    return counts, totals


def _plain_version(rows, longest, least, most, covered):
    counts, totals = _plain_counts(rows, longest)
    found = collections.defaultdict(list)
    for key, a in counts.items():
        lang, *words = key
        if len(words) < 2 or a < least:
            continue
        longer = [f for k, f in counts.items() if k[0] == lang and len(k) > len(key) and f >= least
                  and any(list(k[i : i + len(words)]) == words for i in range(1, len(k)))]
        if any(100 * f >= covered * a for f in longer):
            continue
        cuts = [(1000 * a * totals[lang] // (counts[(lang, *words[:k])] * counts[(lang, *words[k:])]), k) for k in range(1, len(words))]
        score, k = min(cuts)
        found[lang].append((-score, -a, " ".join(words).encode(), counts[(lang, *words[:k])], counts[(lang, *words[k:])]))
    out = set()
    for lang, phrases in found.items():
        for rank, (score, a, phrase, l, r) in enumerate(sorted(phrases)[:most], 1):
            out.add((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return out


def _made_up_rows():
    """Random texts over few words, made up for the test, so that many phrases and ties occur."""
    pick = random.Random(3)
    words = ["New", "york", "city", "the", "é", "\x01", "b", "b\x01", "z\xa0z", "THE", "a"]
    ends = [" ", " ", " ", "  ", "\t", " ", ", ", ".", "\n", "\r\n", ""]
    rows = [(pick.choice(["en", "en", "fr", None, ""]), "".join(pick.choice(words) + pick.choice(ends) for _ in range(pick.randrange(60)))) for _ in range(300)]
    return rows + [("en", None), ("en", ""), ("fr", " ,. \n"), ("en", "new york " * 5000)]


@pytest.mark.parametrize("covered, most", [(100, 2000), (60, 5)])
def test_equals_plain_version(spark, covered, most):
    rows = _made_up_rows()
    docs = spark.createDataFrame([(lang, text, 1) for lang, text in rows], "lang string, text string, n int")
    got = {tuple(r) for r in collocations(docs.repartition(5), 4, 8, most, covered).collect()}
    assert got == _plain_version(rows, 4, 8, most, covered)


def test_counts_stay_whole_across_parts():
    """Counts are summed over parts of the sorted stream, however small these are."""
    rows = _made_up_rows()[:100]
    counts, totals = _plain_counts(rows, 3)
    wanted = {(k[0], len(k) - 1, " ".join(k[1:]), n) for k, n in counts.items() if n >= 5}
    wanted |= {(lang, 0, "", n) for lang, n in totals.items() if n}
    parts = []
    for lang in {"und" if lang is None else lang for lang, _ in rows}:
        texts = [(text or "").encode() for l, text in rows if ("und" if l is None else l) == lang]
        parts += [(s, lang, n) for s, n in collections.Counter(stretches(texts, 3).to_pylist()).items()]
    parts.sort()
    total = collections.Counter()
    for at in range(0, len(parts), 7):
        stretch, lang, n = (list(c) for c in zip(*parts[at : at + 7]))
        batch = prefix_counts(pa.array(lang), pa.array(stretch, pa.binary()), np.array(n), 3, 5)
        for row in batch.to_pylist():
            total[row["lang"], row["size"], row["phrase"].decode()] += row["n"]
    assert {(*k, n) for k, n in total.items() if n >= 5 or k[1] == 0} == wanted


def test_no_rows(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
    assert phrase_counts(spark.createDataFrame([("en", None)], "lang string, text string"), 5, 1).count() == 0
