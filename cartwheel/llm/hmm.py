"""Score texts with a hidden Markov language model trained on the corpus.

Baum-Welch: every task computes the expected use of latent states, moves between
them and words for its part of the corpus, Spark adds the counts up, and the next
turn starts from the model that they give. The scaled forward recursion then sums
over all state sequences, so a score is the exact likelihood of the whole text.

States emit the most frequent words by name and all others by a class of their
ending; a rare word's share of its class follows its count in the corpus. So the
model's size is bounded while the counts it rests on grow with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.text import hash_sample, lower_words, utf8

#: Words that states emit by name, classes of all other words, and their ending in bytes.
NAMED, CLASSES, ENDING = 32_000, 1024, 2
SMOOTHING = 0.1
#: The token that ends each text; no word is empty.
END = b""
SYMBOLS = NAMED + CLASSES
#: Tokens of a text that training holds in memory at once.
TRAINING_WINDOW = 256


@dataclass(frozen=True)
class Hmm:
    """Chances of the first state, of moving between states, and of symbols by state."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray


def held_out(doc_id: Column, folds: int = 10) -> Column:
    """Whether a text is kept from training: one in ``folds``, by the CRC-32 of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == 0, F.lit(False))


def token_counts(docs: DataFrame) -> DataFrame:
    """``word`` (binary) and ``n``: how often each token occurs in the column ``text``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[bytes, int] = {}
        get = seen.get
        for batch in batches:
            for data in utf8(batch.column(0)):
                for word in lower_words(data):
                    seen[word] = get(word, 0) + 1
                seen[END] = get(END, 0) + 1
                if len(seen) > 500_000:
                    yield _counted(seen)
                    seen.clear()
        if seen:
            yield _counted(seen)

    return docs.select("text").mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _counted(seen: dict[bytes, int]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(seen.keys(), type=pa.binary()), pa.array(seen.values(), type=pa.int64())], names=["word", "n"]
    )


def _padded(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Texts, longest first, as columns; and how many of them reach each row."""
    sizes = np.array([len(x) for x in texts])
    grid = np.zeros((sizes[0], len(texts)), dtype=np.int64)
    for i, x in enumerate(texts):
        grid[: len(x), i] = x
    return grid, (sizes[None, :] > np.arange(sizes[0])[:, None]).sum(axis=1)


def log10_likelihood(model: Hmm, texts: list[np.ndarray]) -> np.ndarray:
    """Exact log10 likelihood of each text's symbols, by the scaled forward recursion."""
    out = np.zeros(len(texts))
    order = sorted((i for i in range(len(texts)) if len(texts[i])), key=lambda i: -len(texts[i]))
    at = 0
    while at < len(order):
        some = order[at : at + max(1, min(1024, 1_000_000 // len(texts[order[at]])))]
        at += len(some)
        grid, reach = _padded([texts[i] for i in some])
        total = np.zeros(len(some))
        now = np.broadcast_to(model.start, (len(some), len(model.start)))
        for t, n in enumerate(reach):
            now = (now[:n] @ model.move if t else now[:n]) * model.emit[grid[t, :n]]
            scale = now.sum(axis=1)
            now = now / scale[:, None]
            total[:n] += np.log10(scale)
        out[some] = total
    return out


def _ahead(model: Hmm, chance: np.ndarray, reach: np.ndarray, before: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """Scaled forward chances of states in one window, and their scales; ``before`` ends the window before it."""
    ahead, scale = np.zeros_like(chance), np.ones(chance.shape[:2])
    for t, n in enumerate(reach):
        now = (model.start if before is None else before[:n] @ model.move) * chance[t, :n]
        scale[t, :n] = now.sum(axis=1)
        before = ahead[t, :n] = now / scale[t, :n, None]
    return ahead, scale


def expected_counts(model: Hmm, texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expected first states, moves and (symbol, state) pairs of whole texts: the Baum-Welch E step.

    Texts are read in windows. The way forward keeps only the chances at their borders; the
    way back computes each window anew from there. So counts are exact across borders, and
    memory hardly grows with the length of a text.
    """
    states = len(model.start)
    start, move, emit = np.zeros(states), np.zeros((states, states)), np.zeros((SYMBOLS, states))
    texts = sorted((x for x in texts if len(x)), key=len, reverse=True)
    for at in range(0, len(texts), 1024):
        some = texts[at : at + 1024]

        def window(lo: int) -> tuple[np.ndarray, np.ndarray]:
            return _padded([x[lo : lo + TRAINING_WINDOW] for x in some if len(x) > lo])

        borders: list[np.ndarray | None] = [None]
        for lo in range(0, len(some[0]) - TRAINING_WINDOW, TRAINING_WINDOW):
            grid, reach = window(lo)
            borders.append(_ahead(model, model.emit[grid], reach, borders[-1])[0][-1].copy())
        later = np.zeros((0, states))
        while borders:
            before = borders.pop()
            grid, reach = window(len(borders) * TRAINING_WINDOW)
            chance = model.emit[grid]
            ahead, scale = _ahead(model, chance, reach, before)
            back = np.ones_like(chance)
            for t in range(len(reach) - 1, -1, -1):
                # ``later`` speaks for the token after this one, in the texts that have one.
                back[t, : len(later)] = later @ model.move.T
                move += ahead[t, : len(later)].T @ later
                n = reach[t]
                later = chance[t, :n] * back[t, :n] / scale[t, :n, None]
            both = ahead * back
            real = np.arange(grid.shape[1])[None, :] < reach[:, None]
            symbols, use = grid[real], both[real]
            for k in range(states):
                emit[:, k] += np.bincount(symbols, use[:, k], minlength=SYMBOLS)
        start += both[0].sum(axis=0)
    return start, move * model.move, emit


def _model(start: np.ndarray, move: np.ndarray, emit: np.ndarray) -> Hmm:
    """The M step. Every state keeps a little of the overall symbol shares, so no text is impossible."""
    overall = emit.sum(axis=1) + SMOOTHING
    emit = emit + 100 * (overall / overall.sum())[:, None]
    start, move = start + SMOOTHING, move + SMOOTHING
    return Hmm(start / start.sum(), move / move.sum(axis=1, keepdims=True), emit / emit.sum(axis=0))


def first_model(texts: list[np.ndarray], states: int, turns: int = 20, seed: int = 0) -> Hmm:
    """A model to start from, fitted to a small sample in which each state first owns some texts.

    Windows count as texts here, which is quicker and good enough for a start.
    """
    chance = np.random.default_rng(seed)
    emit = np.zeros((SYMBOLS, states))
    for i, x in enumerate(texts):
        emit[:, i % states] += np.bincount(x, minlength=SYMBOLS)
    emit *= chance.uniform(0.5, 1.5, emit.shape)
    move = np.full((states, states), 1.0) + np.eye(states) * 20 * states
    model = _model(np.ones(states), move * 1000, emit)
    windows = [x[lo : lo + TRAINING_WINDOW] for x in texts for lo in range(0, len(x), TRAINING_WINDOW)]
    for _ in range(turns):
        model = _model(*expected_counts(model, windows))
    return model


def train(encoded: DataFrame, states: int = 8, turns: int = 3, sample: int = 1000) -> Hmm:
    """Baum-Welch over all rows of ``encoded`` (``row`` and ``symbols``), ``turns`` times.

    The first model comes from ``sample`` texts drawn by a hash.
    """
    drawn = hash_sample(encoded.select("row", "symbols"), F.col("row"), sample).collect()
    if not drawn:
        return _model(np.ones(states), np.ones((states, states)), np.zeros((SYMBOLS, states)))
    model = first_model([np.frombuffer(r.symbols, dtype="<u2") for r in drawn], states)
    for _ in range(turns):
        model = _model(*_counts_of_all(encoded, model))
    return model


def _counts_of_all(encoded: DataFrame, model: Hmm) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expected counts of all texts; each task sends at most one row per symbol, state and the start."""
    states = len(model.start)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((SYMBOLS + states + 1, states))
        for batch in batches:
            start, move, emit = expected_counts(model, [np.frombuffer(x, dtype="<u2") for x in batch.column(0).to_pylist()])
            total += np.concatenate([emit, move, start[None, :]])
        used = np.flatnonzero(total.any(axis=1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), *(pa.array(total[used, k]) for k in range(states))],
            names=["row", *(f"s{k}" for k in range(states))],
        )

    columns = [f"s{k}" for k in range(states)]
    summed = (
        encoded.select("symbols")
        .mapInArrow(run, "row long, " + ", ".join(f"{c} double" for c in columns))
        .groupBy("row")
        .agg(*[F.sum(c).alias(c) for c in columns])
        .toPandas()
    )
    total = np.zeros((SYMBOLS + states + 1, states))
    total[summed["row"].to_numpy()] = summed[columns].to_numpy()
    return total[-1], total[SYMBOLS:-1], total[:SYMBOLS]


def score_texts(docs: DataFrame, save: str, states: int = 8, turns: int = 3) -> DataFrame:
    """Likelihood of every text under a model trained on those that are not held out.

    ``docs`` needs ``doc_id`` and ``text``. Returns per row ``doc_id``,
    ``held_out``, ``n_tokens`` (words and one end), ``n_known`` (those that the
    training texts have), ``train_tokens``, ``base_score`` (log10 likelihood by
    smoothed word counts alone) and ``score`` (log10 likelihood by the model).
    Counts and encoded texts are written to the new folder ``save``.

    A NULL or empty text is its end alone. A NULL ``doc_id`` is trained on.
    Repeated rows count as often as they occur. An empty table gives no rows.
    """
    spark = docs.sparkSession
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")
    ).withColumn("held_out", held_out(F.col("doc_id")))
    token_counts(texts.where("NOT held_out")).write.parquet(f"{save}/counts")
    counts = spark.read.parquet(f"{save}/counts")

    ending = F.crc32(F.expr(f"substring(word, -{ENDING})")) % CLASSES
    ends = F.max(F.when(F.length("word") == 0, F.col("n")))
    whole = counts.agg(F.sum("n").alias("n"), F.count("*").alias("v"), ends.alias("ends")).first()
    train_tokens, distinct = whole.n or 0, whole.v
    # A word with this share of all tokens is one of half a million at most.
    frequent = counts.where((F.length("word") > 0) & (F.col("n") >= 2e-6 * train_tokens))
    top = frequent.orderBy(F.desc("n"), "word").limit(NAMED - 1).collect()
    named = {bytes(r.word): (i + 1, r.n) for i, r in enumerate(top)}
    named[END] = (0, whole.ends or 0)
    size, kinds = np.zeros(CLASSES), np.zeros(CLASSES)
    for r in counts.groupBy(ending.alias("k")).agg(F.sum("n").alias("n"), F.count("*").alias("v")).collect():
        size[r.k], kinds[r.k] = r.n, r.v
    for word, (_, n) in named.items():
        if n:
            size[crc32(word[-ENDING:]) % CLASSES] -= n
            kinds[crc32(word[-ENDING:]) % CLASSES] -= 1
    shared = np.log10(size + SMOOTHING * (kinds + 1))
    symbol = {w: i for w, (i, _) in named.items()}
    usual = np.zeros(SYMBOLS)
    for i, n in named.values():
        usual[i] = np.log10(n + SMOOTHING)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 33
        get = symbol.get
        for batch in batches:
            symbols, rare, known, share = [], [], [], []
            for data in utf8(batch.column(2)):
                words = lower_words(data)
                words.append(END)
                found = [get(w, -1) for w in words]
                others = [w for w, i in zip(words, found) if i < 0]
                ids = np.array(found)
                classes = np.array([crc32(w[-ENDING:]) % CLASSES for w in others], dtype=np.int64)
                known.append(float(usual[ids[ids >= 0]].sum()))
                share.append(float(shared[classes].sum()))
                ids[ids < 0] = NAMED + classes
                symbols.append(ids.astype("<u2").tobytes())
                rare.append(others)
            n = batch.num_rows
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.arange(row, row + n)),
                    batch.column(0),
                    batch.column(1),
                    pa.array(symbols, type=pa.binary()),
                    pa.array(rare, type=pa.list_(pa.binary())),
                    pa.array(known),
                    pa.array(share),
                ],
                names=["row", "doc_id", "held_out", "symbols", "rare", "named_log", "class_log"],
            )
            row += n

    texts.select("doc_id", "held_out", "text").mapInArrow(
        encode,
        "row long, doc_id long, held_out boolean, symbols binary, rare array<binary>, named_log double, class_log double",
    ).write.parquet(f"{save}/encoded")
    encoded = spark.read.parquet(f"{save}/encoded")
    model = train(encoded.where("NOT held_out"), states, turns)

    def score(symbols: pa.Array) -> pa.Array:
        return pa.array(log10_likelihood(model, [np.frombuffer(x, dtype="<u2") for x in symbols.to_pylist()]))

    rare = (
        encoded.select("row", F.explode("rare").alias("word"))
        .join(counts, "word", "left")
        .groupBy("row")
        .agg(
            F.sum(F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("rare_log"),
            F.sum(F.when(F.col("n").isNull(), 1).otherwise(0)).alias("unknown"),
        )
    )
    base = float(np.log10(train_tokens + SMOOTHING * (distinct + 1)))
    tokens = (F.octet_length("symbols") / 2).cast("long")
    rare_log = F.coalesce("rare_log", F.lit(0.0))
    return (
        encoded.select(
            "row",
            "doc_id",
            "held_out",
            tokens.alias("n_tokens"),
            "named_log",
            "class_log",
            F.arrow_udf(score, "double")("symbols").alias("path_log"),
        )
        .join(rare, "row", "left")
        .select(
            "doc_id",
            "held_out",
            "n_tokens",
            (F.col("n_tokens") - F.coalesce("unknown", F.lit(0)) - (0 if whole.ends else 1)).alias("n_known"),
            F.lit(train_tokens).cast("long").alias("train_tokens"),
            (F.col("named_log") + rare_log - F.col("n_tokens") * base).alias("base_score"),
            (F.col("path_log") + rare_log - F.col("class_log")).alias("score"),
        )
    )
