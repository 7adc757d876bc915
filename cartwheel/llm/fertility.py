"""Quality rules from how well public tokenizers fit a text.

Ordinary prose of a language takes a steady number of characters per subword
token, hardly any byte fallback and a varied mix of tokens. Markup remains,
encoding damage and machine-made lists fall outside. The bands are learned per
language (per script where the language is unknown or rare) from the whole table.
"""

from __future__ import annotations

import sys
import unicodedata
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.text import CACHE_WORDS

WHITE_SPACE = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_tokens"]
SHARES = ["chars_per_token", "byte_share", "entropy"]
MEASURES = pa.struct(
    [(n, pa.int64()) for n in COUNTS] + [(n, pa.float64()) for n in SHARES] + [("script", pa.string())]
)
MEASURES_SQL = "struct<{}>".format(
    ", ".join([f"{n}: bigint" for n in COUNTS] + [f"{n}: double" for n in SHARES] + ["script: string"])
)


def repeated_words(ids: np.ndarray, window: int = WINDOW) -> int:
    """Words that lie in a window of ``window`` words found twice or more; ``ids`` tell words apart."""
    if len(ids) <= window:
        return 0
    starts = len(ids) - window + 1
    factors = np.cumprod(np.full(window, 0x9E3779B97F4A7C15, dtype=np.uint64))
    mixed = (ids.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
    mixed ^= mixed >> np.uint64(32)
    marks = np.zeros(starts, dtype=np.uint64)
    for j in range(window):
        marks += mixed[j : j + starts] * factors[j]
    ordered = np.sort(marks)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    maybe = np.flatnonzero(np.isin(marks, twice))
    windows = np.ascontiguousarray(ids[maybe[:, None] + np.arange(window)])
    rows = windows.view(np.dtype((np.void, windows.itemsize * window))).ravel()
    _, group, size = np.unique(rows, return_inverse=True, return_counts=True)
    found = maybe[size[group] > 1]
    edges = np.bincount(found, minlength=len(ids) + 1) - np.bincount(
        found + window, minlength=len(ids) + 1
    )
    return int(np.count_nonzero(np.cumsum(edges)))


@lru_cache(maxsize=1)
def _scripts() -> tuple[list[str], np.ndarray]:
    """Names of scripts, and the place of each code point's script among them; 0 is no letter."""
    places, table = {"none": 0}, np.zeros(sys.maxunicode + 1, dtype=np.uint16)
    for code in range(sys.maxunicode + 1):
        if chr(code).isalpha():
            name = unicodedata.name(chr(code), "unnamed").split(" ")[0].lower()
            table[code] = places.setdefault(name, len(places))
    return list(places), table


def script_of(text: str) -> str:
    """Script of most letters, as Unicode names it (``latin``, ``cyrillic``); ``none`` without letters."""
    if text.isascii():
        return "latin" if text.lower() != text.upper() else "none"
    names, table = _scripts()
    counts = np.bincount(table[np.frombuffer(text.encode("utf-32-le"), dtype="<u4")])
    counts[0] = 0
    return names[counts.argmax()]


class Fertility:
    """Measures texts with a SentencePiece model, remembering the tokens of words."""

    def __init__(self, path: str) -> None:
        import sentencepiece

        with open(path, "rb") as file:
            self._model = sentencepiece.SentencePieceProcessor(model_proto=file.read())
        size = self._model.get_piece_size()
        self._is_byte = np.array([self._model.is_byte(i) for i in range(size)])
        self._tokens: dict[bytes, bytes] = {}

    def learn(self, texts: list[list[bytes]]) -> None:
        """Encode the words that no earlier text had."""
        if len(self._tokens) > CACHE_WORDS:
            self._tokens.clear()
        new = list(set().union(*texts).difference(self._tokens))
        ids = self._model.encode([w.decode() for w in new], num_threads=1)
        self._tokens.update(zip(new, [array("I", x).tobytes() for x in ids]))

    def measure(self, text: str, words: list[bytes]) -> tuple:
        """One row of MEASURES for a text whose words are learned."""
        lines = [x for x in text.split("\n") if x.strip(WHITE_SPACE)]
        chars = len(text) - sum(map(text.count, WHITE_SPACE))
        tokens = np.frombuffer(b"".join(map(self._tokens.__getitem__, words)), dtype=np.uint32)
        n = len(tokens)
        per_token = share = entropy = None
        if n:
            ordered = np.sort(tokens)
            ends = np.flatnonzero(np.r_[ordered[1:] != ordered[:-1], True])
            counts = np.diff(ends, prepend=-1)
            share = float(np.count_nonzero(self._is_byte[tokens]) / n)
            per_token = chars / n
            # Against the most that so many tokens can have, so that length does not matter.
            entropy = float(1 - (counts * np.log2(counts)).sum() / (n * np.log2(n))) if n > 1 else 1.0
        return (
            len(words),
            chars,
            sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)),
            repeated_words(np.fromiter(map(hash, words), np.int64, len(words))),
            n,
            per_token,
            share,
            entropy,
            script_of(text),
        )


@lru_cache(maxsize=2)
def _fertility(path: str) -> Fertility:
    return Fertility(path)


def measures(text: Column, vocabulary: str) -> Column:
    """Counts and tokenizer measures of a text column, as a struct."""

    def run(texts: pa.Array) -> pa.Array:
        tool = _fertility(vocabulary)
        rows: list[tuple] = []
        values = [x or "" for x in texts.to_pylist()]
        for lo in range(0, len(values), 500):
            block = values[lo : lo + 500]
            words = [x.encode().split() for x in block]
            tool.learn(words)
            rows.extend(map(tool.measure, block, words))
        names = [f.name for f in MEASURES]
        return pa.array([dict(zip(names, r)) for r in rows], type=MEASURES)

    return F.arrow_udf(run, MEASURES_SQL).asNondeterministic()(text.cast("string"))


def base_failed(min_words: int = 20, max_repeat_percent: int = 30) -> Column:
    """Too few words, or too many of them in repeated passages."""
    return (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")
    )


def fertility_bands(measured: DataFrame, least: int = 50) -> DataFrame:
    """Median and interquartile distance of each measure, as a struct ``_limits`` per ``band``.

    Every text that passes the base rules counts for its language and for its script.
    Those with fewer than ``least`` texts get no row: little can be said of them.
    """
    quartiles = [F.percentile_approx(m, [0.25, 0.5, 0.75], 2000).alias(m) for m in SHARES]
    found = (
        measured.where(~base_failed())
        .select(F.explode(F.array("_language", "_script")).alias("band"), *SHARES)
        .where("band IS NOT NULL")
        .groupBy("band")
        .agg(F.count("*").alias("n"), *quartiles)
        .where(F.col("n") >= least)
    )
    return found.select(
        "band",
        F.struct(
            *[F.col(m)[1].alias(f"{m}_median") for m in SHARES],
            *[(F.col(m)[2] - F.col(m)[0]).alias(f"{m}_spread") for m in SHARES],
        ).alias("_limits"),
    )


def outside_band(measure: str, width: float, least: float, noise: int) -> Column:
    """How far a measure is from its median, against ``width`` interquartile distances.

    The distance allowed is ``least`` at the least, and grows for texts with few
    tokens, whose measures scatter more: by sqrt(1 + noise / tokens).
    """
    allowed = F.greatest(width * F.col(f"_limits.{measure}_spread"), F.lit(least)) * F.sqrt(
        1 + F.lit(noise) / F.greatest("n_tokens", F.lit(1))
    )
    return (F.col(measure) - F.col(f"_limits.{measure}_median")) / allowed


def apply_fertility_rules(
    docs: DataFrame,
    vocabulary: str,
    save: str,
    carry: list[str] | None = None,
    width: float = 3.5,
    noise: int = 100,
) -> DataFrame:
    """``docs`` with the measures of ``text``, ``base_failed`` and ``kept``.

    Rejected are texts with unusually many or few characters per token, more
    byte fallback or less varied tokens than their language has. The columns
    ``carry`` (all by default) are carried along; those whose names clash with a
    new column give way to it. ``docs`` may have a ``lang`` column. The measured rows and
    the bands are written to the new folder ``save``, because the bands need all
    rows before the first verdict.

    A NULL text has no words and fails the base rules, as an empty one does. A
    text of an unknown language, or one too rare for a band, is held against its script;
    if that is too rare as well, the text is kept if it passes the base rules.
    Repeated rows count as often as they occur. An empty table gives no rows.
    """
    taken = {f.name for f in MEASURES} | {"band", "base_failed", "kept", "_language", "_script", "_limits"}
    language = F.col("lang").cast("string") if "lang" in docs.columns else F.lit(None).cast("string")
    docs.select("*", measures(F.col("text"), vocabulary).alias("_m")).select(
        *[c for c in carry or docs.columns if c not in taken],
        *[F.col(f"_m.{f.name}").alias(f.name) for f in MEASURES],
        F.lower(F.trim(language)).alias("_language"),
        F.concat(F.lit("script "), F.col("_m.script")).alias("_script"),
    ).write.parquet(f"{save}/measured")
    measured = docs.sparkSession.read.parquet(f"{save}/measured")
    # Read back, their size is known, and Spark sends them to all tasks only if they are small.
    fertility_bands(measured).write.parquet(f"{save}/bands")
    bands = docs.sparkSession.read.parquet(f"{save}/bands")
    own = bands.select(F.col("band").alias("_language"), F.col("_limits").alias("_own"))
    wider = bands.select(F.col("band").alias("_script"), F.col("_limits").alias("_wider"))
    odd = (
        (F.abs(outside_band("chars_per_token", width, 0.02, noise)) > 1)
        | (outside_band("byte_share", width, 0.02, noise) > 1)
        | (outside_band("entropy", width, 0.02, noise) < -1)
    )
    return (
        measured.join(own, "_language", "left")
        .join(wider, "_script", "left")
        .withColumn("_limits", F.coalesce("_own", "_wider"))
        .withColumn("band", F.when(F.col("_own").isNotNull(), F.col("_language")).otherwise(F.col("_script")))
        .withColumn("base_failed", base_failed())
        .withColumn("kept", ~F.col("base_failed") & ~F.coalesce(odd, F.lit(False)))
        .drop("_language", "_script", "_own", "_wider", "_limits")
    )
