"""Grade the severity of toxic language with cumulative-link ordinal regression.

One set of weights for words and word beginnings places a text on a scale, and
ordered thresholds cut the scale into grades: P(grade >= k) = sigmoid(weights . words - threshold k). The
expected severity is the sum of these probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.text import hash_sample, utf8

GRADES = 3
#: ASCII characters other than letters part words here, so marks around a word don't hide it.
_LETTERS = bytes(b if chr(b).isalpha() or b > 127 else 32 for b in range(256))


#: Lengths in bytes of the word beginnings that are features: inflected forms share them.
BEGINNINGS = range(4, 9)


def word_features(data: bytes) -> set[bytes]:
    """Distinct words of a UTF-8 text and their beginnings, in lower case; words are runs of letters."""
    words = set(data.lower().translate(_LETTERS).split())
    return words.union(*[{w[:n] for w in words} for n in BEGINNINGS])


@dataclass(frozen=True)
class SeverityModel:
    """Word weights shared by all grades, and a rising threshold for each grade from 1."""

    weights: dict[bytes, float]
    thresholds: tuple[float, ...]

    def chances(self, words: set[bytes]) -> np.ndarray:
        """P(grade >= k) for each k from 1."""
        place = sum(self.weights[w] for w in words & self.weights.keys())
        return 1 / (1 + np.exp(np.clip(np.array(self.thresholds) - place, -500, 500)))


def labelled_sample(docs: DataFrame, labels: DataFrame, most: int = 8_000) -> DataFrame:
    """``text`` and ``toxic`` of at most ``most`` labelled documents, drawn by a hash of the id."""
    named = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL")
    drawn = hash_sample(
        named.select("doc_id", F.col("toxic").cast("int").alias("toxic")), F.col("doc_id"), most
    )
    return docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("text", "toxic")


def feature_sets(text: Column) -> Column:
    """Features of a text column."""

    def run(texts: pa.Array) -> pa.Array:
        return pa.array([sorted(word_features(x)) for x in utf8(texts)], type=pa.list_(pa.binary()))

    return F.arrow_udf(run, "array<binary>").asNondeterministic()(text.cast("string"))


def fit_severity(sample: DataFrame, least: int = 3, penalty: float = 2e-5) -> SeverityModel:
    """Fit the model to ``text`` and ``toxic`` (0 or 1) of a bounded sample.

    Features are all that ``least`` different toxic texts hold and that are e times as
    common there as elsewhere; rarer ones would only tell single texts apart. The
    number is fixed, so a language with few toxic texts has features of its own. Labels say whether a text
    is toxic, not how badly: toxic texts are graded 1 to 3 by thirds of the number
    of telling features in them. Equal texts count once.
    Without toxic or without other texts, nothing is ever toxic.
    """
    rows = (
        sample.where("toxic IS NOT NULL")
        .groupBy(F.xxhash64("text").alias("copy"))
        .agg(F.first("text").alias("text"), F.max("toxic").alias("toxic"))
        .select(feature_sets(F.col("text")).alias("words"), F.when(F.col("toxic") > 0, 1).otherwise(0).alias("toxic"))
        .checkpoint()
    )
    size = {r.toxic: r["count"] for r in rows.groupBy("toxic").count().collect()}
    if len(size) < 2:
        return SeverityModel({}, (np.inf,) * GRADES)
    both = (F.sum("toxic") + 0.5) / (size[1] + 1)
    other = (F.count("*") - F.sum("toxic") + 0.5) / (size[0] + 1)
    features = (
        rows.select(F.explode("words").alias("word"), "toxic")
        .groupBy("word")
        .agg(F.log(both / other).alias("lean"), F.sum("toxic").alias("hits"))
        .where((F.col("hits") >= least) & (F.col("lean") > 1))
        .orderBy(F.desc(F.col("lean") * F.col("hits")), "word")
        .collect()
    )
    index = {bytes(r.word): i for i, r in enumerate(features)}

    def places(words: pa.Array) -> pa.Array:
        return pa.array([[index[w] for w in x if w in index] for x in words.to_pylist()], type=pa.list_(pa.int32()))

    found = rows.select(F.arrow_udf(places, "array<int>")("words").alias("words"), "toxic").collect()
    sets = [r.words for r in found]
    toxic = np.array([r.toxic for r in found])
    number = np.array([len(s) for s in sets])
    cuts = np.quantile(number[toxic == 1], [(k + 1) / GRADES for k in range(GRADES - 1)])
    grade = np.where(toxic == 1, 1 + np.searchsorted(cuts, number), 0)
    weights, thresholds = _fit(sets, grade, len(index), penalty)
    return SeverityModel(
        {w: float(weights[i]) for w, i in index.items() if weights[i]}, tuple(thresholds.tolist())
    )


def _fit(
    words: list[list[int]], grade: np.ndarray, size: int, penalty: float, steps: int = 600, rate: float = 0.1
) -> tuple[np.ndarray, np.ndarray]:
    """Adam on the cumulative-link likelihood; the penalty then shrinks weights towards zero.

    The thresholds stay in order, since each is the last plus an exponential.
    """
    row = np.repeat(np.arange(len(words)), [len(w) for w in words])
    column = np.array([i for w in words for i in w], dtype=np.int64)
    over = grade[:, None] >= np.arange(1, GRADES + 1)
    free = np.r_[np.zeros(size), 1.0, np.zeros(GRADES - 1)]
    mean, square = np.zeros_like(free), np.zeros_like(free)
    for t in range(1, steps + 1):
        weights = free[:size]
        gaps = np.r_[free[size], np.exp(free[size + 1 :])]
        place = np.bincount(row, weights[column], minlength=len(words))
        miss = 1 / (1 + np.exp(np.clip(np.cumsum(gaps) - place[:, None], -500, 500))) - over
        pull = np.bincount(column, miss.sum(axis=1)[row], minlength=size) / len(words)
        lift = -np.cumsum(miss.mean(axis=0)[::-1])[::-1]
        step = np.r_[pull + penalty * weights, lift * np.r_[1.0, gaps[1:]]]
        mean = 0.9 * mean + 0.1 * step
        square = 0.999 * square + 0.001 * step**2
        free -= rate * (mean / (1 - 0.9**t)) / (np.sqrt(square / (1 - 0.999**t)) + 1e-8)
        free[:size] = np.sign(free[:size]) * np.maximum(np.abs(free[:size]) - penalty * rate, 0)
    return free[:size], np.cumsum(np.r_[free[size], np.exp(free[size + 1 :])])


def severity(text: Column, model: SeverityModel) -> Column:
    """Expected severity, from 0 to GRADES, and the chance of any toxicity, as a struct.

    A NULL or empty text has no words; its severity is that of a text without
    telling words.
    """
    kind = pa.struct([("severity", pa.float64()), ("toxic_chance", pa.float64())])

    def run(texts: pa.Array) -> pa.Array:
        chances = [model.chances(word_features(x)) for x in utf8(texts)]
        return pa.array([{"severity": float(c.sum()), "toxic_chance": float(c[0])} for c in chances], type=kind)

    return F.arrow_udf(run, "struct<severity: double, toxic_chance: double>").asNondeterministic()(
        text.cast("string")
    )


def grade_toxicity(docs: DataFrame, model: SeverityModel, reject_at: float = 0.5) -> DataFrame:
    """``docs`` with ``severity``, ``toxic_chance`` and ``toxic`` (the chance is ``reject_at`` or more).

    Whole texts are graded. Columns of ``docs`` with one of these names give way
    to it. Repeated rows are graded each; an empty table gives no rows.
    """
    taken = {"severity", "toxic_chance", "toxic"}
    return docs.select("*", severity(F.col("text"), model).alias("_s")).select(
        *[c for c in docs.columns if c not in taken],
        F.col("_s.severity").alias("severity"),
        F.col("_s.toxic_chance").alias("toxic_chance"),
        (F.col("_s.toxic_chance") >= reject_at).alias("toxic"),
    )
