"""Identify languages by combining several kinds of evidence.

Bayes' rule joins how likely the text is in each language with the language that
the markup declares, the suffix of the address and the host. What a declaration
and an address are worth is counted over the whole table: grouped sums of what
the texts alone suggest. A host's shares lean on those of its suffix, and these
on the overall ones, the more so the fewer texts it has.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.text import hash_sample, lower_words, utf8

#: How many texts' worth the shares one level up count for.
LEAN = 20.0


@dataclass(frozen=True)
class WordModel:
    """log P(word | language) of common words, and of a word that is not among them."""

    languages: tuple[str, ...]
    words: dict[bytes, np.ndarray]
    other: np.ndarray

    def evidence(self, data: bytes) -> np.ndarray:
        """log P(text | language), up to a constant.

        Neighbouring words are far from independent, so n words count as sqrt(n).
        """
        words = lower_words(data)
        if not words:
            return np.zeros(len(self.languages))
        known = self.words
        found = [known[w] for w in words if w in known]
        total = np.sum(found, axis=0) if found else np.zeros(len(self.languages))
        return (total + (len(words) - len(found)) * self.other) / len(words) ** 0.5


def fit_words(labelled: DataFrame, most: int = 8000, words: int = 20_000, languages: int = 200) -> WordModel:
    """Count words per language in at most ``most`` rows of ``text`` and ``lang``, drawn by a hash."""
    named = labelled.where("text IS NOT NULL AND trim(lang) != ''")
    drawn = hash_sample(named.select(F.lower(F.trim("lang")).alias("lang"), "text"), F.col("text"), most)

    def count(batches):
        seen: Counter = Counter()
        for batch in batches:
            for lang, data in zip(batch.column(0).to_pylist(), utf8(batch.column(1))):
                seen.update((lang, w) for w in lower_words(data))
        langs, names = zip(*seen) if seen else ((), ())
        yield pa.RecordBatch.from_arrays(
            [pa.array(langs, pa.string()), pa.array(names, pa.binary()), pa.array(seen.values(), pa.int64())],
            names=["lang", "word", "n"],
        )

    counts = drawn.mapInArrow(count, "lang string, word binary, n long").groupBy("lang", "word").agg(F.sum("n").alias("n")).checkpoint()
    sizes = counts.groupBy("lang").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "lang").limit(languages).collect()
    names = tuple(sorted(r.lang for r in sizes))
    if not names:
        return WordModel(("und",), {}, np.zeros(1))
    at = {n: i for i, n in enumerate(names)}
    total = np.array([next(r.n for r in sizes if r.lang == n) for n in names], dtype=float)
    top = counts.groupBy("word").agg(F.sum("n").alias("all"), F.collect_list(F.struct("lang", "n")).alias("by")).orderBy(F.desc("all"), "word").limit(words).collect()
    table = {bytes(r.word): np.full(len(names), 0.5) for r in top}
    for r in top:
        for x in r.by:
            if x.lang in at:
                table[bytes(r.word)][at[x.lang]] += x.n
    covered = sum(table.values())
    return WordModel(names, {w: np.log(n / total) for w, n in table.items()}, np.log(np.maximum(total - covered, 0.01 * total) / total))


def host_suffix(host: Column) -> Column:
    """The last label of a host; empty without a dot."""
    return F.when(host.contains("."), F.substring_index(host, ".", -1)).otherwise("")


def _shares(rows: DataFrame, keys: list[str], names: list[str], prefix: str) -> DataFrame:
    return rows.groupBy(*keys).agg(*[F.sum(f"p{i}").alias(f"{prefix}{i}") for i in range(len(names))])


def identify_languages(texts: DataFrame, model: WordModel, keys: list[str]) -> DataFrame:
    """Language of every row by all evidence, and how sure that is.

    ``texts`` has the columns ``keys``, ``text``, ``declared`` (a language code
    such as ``en`` or ``en-GB``) and ``host``. Returns ``keys``, ``lang``,
    ``confidence``, ``text_lang`` (by the text alone), ``declared`` (without region or
    script: ``en``, ``fil``) and ``host``.

    NULL or empty evidence says nothing: a row without any gets the most common
    language. A row's own text is left out of its host's and suffix's counts, so
    that it does not speak twice. Repeated rows count as often as they occur. An
    empty table gives no rows.
    """
    names = list(model.languages)
    span = range(len(names))

    def evidence(values: pa.Array) -> pa.Array:
        return pa.array([model.evidence(x).tolist() for x in utf8(values)], type=pa.list_(pa.float64()))

    rows = texts.select(
        *keys,
        F.coalesce(F.lower(F.regexp_extract(F.trim("declared"), "^[^-_]*", 0)), F.lit("")).alias("declared"),
        F.coalesce(F.lower("host"), F.lit("")).alias("host"),
        F.arrow_udf(evidence, "array<double>").asNondeterministic()(F.col("text").cast("string")).alias("e"),
    ).withColumn("suffix", host_suffix(F.col("host")))
    most = F.array_max("e")
    rows = rows.select("*", *[F.exp(F.col("e")[i] - most).alias(f"w{i}") for i in span])
    whole = sum((F.col(f"w{i}") for i in span), F.lit(0.0))
    rows = rows.select(*keys, "declared", "host", "suffix", "e", *[(F.col(f"w{i}") / whole).alias(f"p{i}") for i in span]).checkpoint()

    overall = rows.agg(*[(F.sum(f"p{i}") + 1).alias(f"p{i}") for i in span]).first()
    overall = [x or 1.0 for x in overall]
    share = [x / sum(overall) for x in overall]
    said = _shares(rows, ["declared"], names, "d")
    joined = (
        rows.join(said, "declared")
        .join(_shares(rows, ["suffix"], names, "s"), "suffix")
        .join(_shares(rows, ["suffix", "host"], names, "h"), ["suffix", "host"])
    )
    # Shares of the suffix, then of the host, each without the row itself.
    near = [F.col(f"s{i}") - F.col(f"p{i}") + LEAN * share[i] for i in span]
    joined = joined.select("*", *[(near[i] / sum(near, F.lit(0.0))).alias(f"n{i}") for i in span])
    prior = [F.col(f"h{i}") - F.col(f"p{i}") + LEAN * F.col(f"n{i}") for i in span]
    # P(declared | language): how often texts of that language declare this, against all of them.
    claim = [(F.col(f"d{i}") - F.col(f"p{i}") + 0.1) / overall[i] for i in span]
    logs = [
        F.col("e")[i] + F.log(F.greatest(prior[i], F.lit(1e-9))) + F.when(F.col("declared") != "", F.log(F.greatest(claim[i], F.lit(1e-9)))).otherwise(0.0)
        for i in span
    ]
    best = F.array_max(F.array(*[F.struct(x.alias("log"), F.lit(n).alias("lang")) for x, n in zip(logs, names)]))
    by_text = F.array_max(F.array(*[F.struct(F.col(f"p{i}").alias("p"), F.lit(n).alias("lang")) for i, n in enumerate(names)]))
    return joined.select(*keys, "declared", "host", F.array(*logs).alias("logs"), best.alias("best"), by_text.alias("by_text")).select(
        *keys,
        F.col("best.lang").alias("lang"),
        (1 / F.aggregate("logs", F.lit(0.0), lambda s, x: s + F.exp(x - F.col("best.log")))).alias("confidence"),
        F.col("by_text.lang").alias("text_lang"),
        "declared",
        "host",
    )
