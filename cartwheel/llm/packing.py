"""Pack token sequences under several limits at once.

Vector bin packing: every example has a demand of tokens, segments and
loss-bearing tokens, and a training sequence has a limit on each. The open
sequence takes the example whose demand has the largest dot product with the
room left in it, so examples that use what is plentiful go first. What no whole
example fills is filled with a cut of the longest one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.text import byte_bpe

PIECES = (
    "doc_id long, start long, length long, token_ids binary, doc_tokens long, "
    "loss_tokens long, sequence_id long, offset long"
)


@dataclass(frozen=True)
class Limits:
    """What one training sequence may hold."""

    tokens: int = 2048
    segments: int = 256
    loss_tokens: int = 2048


@dataclass(frozen=True)
class Piece:
    """Tokens ``start`` to ``start + length`` of an example, at ``offset`` of a sequence."""

    example: int
    start: int
    length: int
    sequence: int
    offset: int


class Packer:
    """Packs a stream of examples, holding a bounded pool of them.

    An example is (tokens, tokens before the first loss-bearing one). With
    ``cut`` an example may be spread over sequences, and a sequence that can't
    be filled is closed at a power of two, so that it needs no padding.
    """

    def __init__(self, limits: Limits, cut: bool = True) -> None:
        self.limits, self.cut, self.sequence = limits, cut, 0
        self._caps = np.array([limits.tokens, limits.segments, limits.loss_tokens], dtype=np.int64)
        self.key = np.zeros(0, dtype=np.int64)
        self.total, self.plain, self.at = self.key.copy(), self.key.copy(), self.key.copy()

    def add(self, keys: list[int], totals: list[int], plain: list[int]) -> None:
        """Put examples into the pool."""
        self.key = np.concatenate([self.key, np.array(keys, dtype=np.int64)])
        self.total = np.concatenate([self.total, np.array(totals, dtype=np.int64)])
        self.plain = np.concatenate([self.plain, np.array(plain, dtype=np.int64)])
        self.at = np.concatenate([self.at, np.zeros(len(keys), dtype=np.int64)])

    def pack(self, leave: int = 0) -> Iterator[list[Piece]]:
        """Close sequences while the pool holds more than ``leave`` examples."""
        while np.count_nonzero(self.at < self.total) > leave:
            yield self._fill()
        live = self.at < self.total
        self.key, self.total, self.plain, self.at = (
            x[live] for x in (self.key, self.total, self.plain, self.at)
        )

    def _fill(self) -> list[Piece]:
        tokens = self.total - self.at
        need = np.stack(
            [tokens, np.ones_like(tokens), self.total - np.maximum(self.at, self.plain)], axis=1
        )
        share = need / self._caps
        usual = share.mean(axis=0)
        free = tokens > 0
        room = self._caps.copy()
        taken: list[tuple[int, int]] = []
        while room[0] > 0 and room[1] > 0:
            fits = free & (need <= room).all(axis=1)
            score = share @ (usual * room / self._caps)
            if fits.any():
                i = int(np.argmax(np.where(fits, score, -1.0)))
                length = int(tokens[i])
            elif not self.cut and taken:
                break
            else:
                # Prompt tokens bear no loss, so a cut may hold all of those left and some others.
                ahead = np.maximum(self.plain - self.at, 0)
                most = np.where(free, np.minimum(np.minimum(tokens, room[0]), ahead + room[2]), 0)
                if not most.any():
                    break
                i = int(np.argmax(np.where(most == most.max(), tokens, -1)))
                length = int(most[i])
            loss = max(0, int(self.at[i]) + length - max(int(self.at[i]), int(self.plain[i])))
            free[i] = False
            room -= (length, 1, loss)
            taken.append((i, length))
        return self._close(taken)

    def _close(self, taken: list[tuple[int, int]]) -> list[Piece]:
        used = sum(length for _, length in taken)
        if self.cut and used < self.limits.tokens:
            used = 1 << (used.bit_length() - 1)
        pieces, offset = [], 0
        for i, length in taken:
            if length := min(length, used - offset):
                pieces.append(
                    Piece(int(self.key[i]), int(self.at[i]), length, self.sequence, offset)
                )
                self.at[i] += length
                offset += length
        self.sequence += 1
        return pieces


def pack_documents(
    docs: DataFrame,
    vocabulary: str,
    limits: Limits = Limits(),
    end_id: int = 1,
    text: str = "text",
    prompt: str | None = None,
    cut: bool = True,
    pool: int = 2048,
) -> DataFrame:
    """Tokenize and pack ``docs`` (``doc_id``, a text and, for instructions, a prompt).

    Tokens of the prompt come first and bear no loss; ``end_id`` closes each
    example. Returns one row per piece: ``doc_id``, ``start`` and ``length`` in
    the example, its ``token_ids`` (little-endian unsigned 32-bit), the
    example's ``doc_tokens``, ``loss_tokens`` of the piece, ``sequence_id`` and
    ``offset`` in that sequence. With ``cut`` every token lies in exactly one
    piece. Without it an example over a limit is still cut, into sequences that
    it starts; all others stay whole.

    A NULL text or prompt is empty, an empty example is its ``end_id``, repeated
    rows and repeated or NULL ids are examples of their own, and an empty table
    gives no rows. Each input partition is packed by itself with ``pool``
    examples at a time, so there is no shuffle and memory stays bounded.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_bpe(vocabulary)
        packer = Packer(limits, cut)
        base = TaskContext.get().partitionId() << 33
        held: dict[int, tuple[int | None, np.ndarray, int]] = {}
        end = np.array([end_id], dtype="<u4")
        seen = 0

        def emit(leave: int) -> Iterator[pa.RecordBatch]:
            rows: list[tuple] = []
            size = 0
            for pieces in packer.pack(leave):
                for p in pieces:
                    doc_id, ids, plain = held[p.example]
                    stop = p.start + p.length
                    part = ids[p.start : stop].tobytes()
                    loss = max(0, stop - max(p.start, plain))
                    rows.append(
                        (doc_id, p.start, p.length, part, len(ids), loss, base + p.sequence, p.offset)
                    )
                    size += len(part)
                    if stop == len(ids):
                        del held[p.example]
                if size > 8_000_000:
                    yield _batch(rows)
                    rows, size = [], 0
            if rows:
                yield _batch(rows)

        for batch in batches:
            texts, prompts = batch.column(1), batch.column(2)
            for lo in range(0, batch.num_rows, pool):
                keys, totals, plains = [], [], []
                for k in range(lo, min(lo + pool, batch.num_rows)):
                    before = encoder.encode(prompts[k].as_py() or "")
                    ids = np.concatenate([before, encoder.encode(texts[k].as_py() or ""), end])
                    held[seen] = (batch.column(0)[k].as_py(), ids, len(before))
                    keys.append(seen)
                    totals.append(len(ids))
                    plains.append(len(before))
                    seen += 1
                packer.add(keys, totals, plains)
                yield from emit(pool // 4)
        yield from emit(0)

    prompts = F.col(prompt) if prompt else F.lit(None)
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col(text).cast("string").alias("text"),
        prompts.cast("string").alias("prompt"),
    ).mapInArrow(run, PIECES)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    names = ["doc_id", "start", "length", "token_ids", "doc_tokens", "loss_tokens", "sequence_id", "offset"]
    kinds = [pa.binary() if n == "token_ids" else pa.int64() for n in names]
    return pa.RecordBatch.from_arrays(
        [pa.array(c, type=t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)], names=names
    )


def piece_digests(pieces: DataFrame) -> DataFrame:
    """Pieces with the CRC-32 of their token ids in place of the ids."""
    return pieces.select(
        "doc_id",
        "start",
        "length",
        F.crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "loss_tokens",
    )
