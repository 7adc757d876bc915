"""SentencePiece BPE encoding and decoding by suffix-array matching.

All words of a batch form one text. Its suffix array is sorted as far as pieces
are long; a binary search gives the range of suffixes that start with a piece,
so every occurrence of every piece is found at once. The occurrences are edges
between positions. They are sorted by where they end and relaxed in that order:
of the edges that end at a position, exactly one continues the best path before
it in the way that BPE merging would, so the path found is the one that merging
by score gives.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.text import CACHE_CHARS, CACHE_WORDS

SPACE = "▁"
_UNITS = re.compile(" *[^ ]+| +")
#: Characters of new words that are matched together.
BLOCK_CHARS = 400_000
_MEMO = 1 << 21
#: Stands for a NUL within a word; no character has this number.
_NUL = 0x110000


class Pieces:
    """The vocabulary of a SentencePiece BPE model, prepared for matching."""

    def __init__(self, path: str) -> None:
        import sentencepiece

        with open(path, "rb") as file:
            model = sentencepiece.SentencePieceProcessor(model_proto=file.read())
        size = model.get_piece_size()
        self.byte_ids = {int(model.id_to_piece(i)[1:-1], 16): i for i in range(size) if model.is_byte(i)}
        names = {
            model.id_to_piece(i): i
            for i in range(size)
            if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))
        }
        #: Bytes that each id stands for.
        self.text = [model.id_to_piece(i).replace(SPACE, " ").encode() for i in range(size)]
        for value, i in self.byte_ids.items():
            self.text[i] = bytes([value])
        for i in range(size):
            if model.is_control(i) or model.is_unknown(i):
                self.text[i] = b""
        #: Order in which merging makes a piece; single characters are there from the start.
        self.other = size
        by_score = sorted((n for n in names if len(n) > 1), key=lambda n: -model.get_score(names[n]))
        self.order = np.full(size + 1, -1, dtype=np.int64)
        self.order[[names[n] for n in by_score]] = np.arange(len(by_score))
        self.left = np.arange(size + 1)
        self.right = np.arange(size + 1)
        pairs: dict[int, int] = {}
        for name, i in names.items():
            for cut in range(1, len(name)):
                a, b = names.get(name[:cut]), names.get(name[cut:])
                if a is not None and b is not None:
                    pairs[a * (size + 1) + b] = self.order[i]
        self.pairs = np.array(sorted(pairs))
        self.pair_order = np.array([pairs[k] for k in self.pairs.tolist()])
        self.names = {n: i for n, i in names.items() if len(n) == 1 or self._made(n, i, names)}
        self.longest = max(map(len, self.names))
        self._ids = np.array(list(self.names.values()), dtype=np.int32)
        self._sizes = np.array([len(n) for n in self.names], dtype=np.int32)
        self._letters = np.zeros((len(self.names), self.longest), dtype=np.uint32)
        for i, n in enumerate(self.names):
            self._letters[i, : len(n)] = [ord(c) for c in n]
        self._memo = np.full(_MEMO, -1, dtype=np.int64)
        self._known: dict[str, bytes] = {}

    def _made(self, name: str, i: int, names: dict[str, int]) -> bool:
        """Merge a piece's own characters; keep its last merge. False if merging never makes it."""
        parts = list(name)
        while len(parts) > 1:
            ranks = [self.order[names[a + b]] if a + b in names else 1 << 40 for a, b in zip(parts, parts[1:])]
            at = int(np.argmin(ranks)) if len(ranks) > 1 else 0
            if ranks[at] == 1 << 40 or parts[at] not in names or parts[at + 1] not in names:
                return False
            if len(parts) == 2:
                self.left[i], self.right[i] = names[parts[0]], names[parts[1]]
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return True

    def adjoining(self, before: np.ndarray, after: np.ndarray) -> np.ndarray:
        """Whether merging leaves a border between the two pieces of each pair.

        Undoes their merges from the last to the first. If the parts that then
        meet at the border have a merge of their own that comes earlier, merging
        would have taken it.
        """
        key = before.astype(np.int64) * (self.other + 1) + after
        slot = (key * 0x9E3779B1) % _MEMO
        seen = self._memo[slot]
        result = (seen & 1).astype(bool)
        new = np.flatnonzero(seen >> 1 != key)
        if len(new):
            ask, where = np.unique(key[new], return_inverse=True)
            answer = self._adjoining(*np.divmod(ask, self.other + 1))
            result[new] = answer[where]
            self._memo[(ask * 0x9E3779B1) % _MEMO] = ask * 2 + answer
        return result

    def _adjoining(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        good = np.ones(len(a), dtype=bool)
        limit = np.full(len(a), 1 << 40)
        live = np.arange(len(a))
        while len(live):
            x, y = a[live], b[live]
            key = x * (self.other + 1) + y
            at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
            merged = (self.pairs[at] == key) & (self.pair_order[at] < limit[live])
            good[live[merged]] = False
            first = self.order[x] > self.order[y]
            limit[live] = np.where(first, self.order[x], self.order[y] + 1)
            a[live] = np.where(first, self.right[x], x)
            b[live] = np.where(first, y, self.left[y])
            live = live[~merged & (np.maximum(self.order[x], self.order[y]) >= 0)]
        return good

    def learn(self, units: list[str]) -> None:
        """Encode words that no earlier text had, in blocks."""
        block, size = [], 0
        for unit in units:
            block.append(unit)
            size += len(unit) + 1
            if size > BLOCK_CHARS:
                self._known.update(zip(block, self._match(block)))
                block, size = [], 0
        if block:
            self._known.update(zip(block, self._match(block)))

    def _match(self, units: list[str]) -> list[bytes]:
        text = "\0".join(units).replace(" ", SPACE) + "\0"
        codes = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32).copy()
        codes[codes == 0] = _NUL
        codes[np.cumsum([len(u) + 1 for u in units]) - 1] = 0
        suffixes = suffix_array(codes, self.longest)
        start, end, piece = self._edges(codes, suffixes)
        last, back = relax(codes, start, end, piece, self)
        return self._paths(text, codes, last, back)

    def _edges(self, codes: np.ndarray, suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and id of every occurrence of every piece."""
        sizes = self._sizes
        low, high = np.zeros(len(sizes), dtype=np.int64), np.full(len(sizes), len(codes))
        padded = np.concatenate([codes, np.zeros(self.longest, dtype=np.uint32)])
        for depth in range(self.longest):
            live = np.flatnonzero((sizes > depth) & (low < high))
            letter = self._letters[live, depth]
            ends = []
            for after in (False, True):
                a, b = low[live], high[live]
                while (open_ := a < b).any():
                    middle = (a + b) // 2
                    there = padded[suffixes[np.minimum(middle, len(codes) - 1)] + depth]
                    up = open_ & ((there <= letter) if after else (there < letter))
                    a, b = np.where(up, middle + 1, a), np.where(open_ & ~up, middle, b)
                ends.append(a)
            low[live], high[live] = ends
        number = high - low
        which = np.repeat(np.arange(len(sizes), dtype=np.int32), number)
        found = np.arange(len(which)) + np.repeat(low - np.cumsum(number) + number, number)
        start = suffixes[found].astype(np.int32)
        return start, start + sizes[which], self._ids[which]

    def _paths(self, text: str, codes: np.ndarray, last: np.ndarray, back: np.ndarray) -> list[bytes]:
        """Follow the path of each word from its end; characters without a piece become bytes."""
        ends = np.flatnonzero(codes == 0)
        begins = np.r_[0, ends[:-1] + 1]
        at, word = ends.copy(), np.arange(len(ends))
        steps: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        while len(word := word[at[word] > begins[word]]):
            steps.append((word, at[word], last[at[word]]))
            at[word] = back[at[word]]
        if not steps:
            return [b""] * len(ends)
        words, places, ids = (np.concatenate(x) for x in zip(*steps))
        order = np.argsort(places)
        words, places, ids = words[order], places[order], ids[order]
        odd = ids == self.other
        packed = ids.astype("<u4").tobytes()
        bounds = np.searchsorted(words, np.arange(len(ends) + 1)).tolist()
        out = [packed[4 * a : 4 * b] for a, b in zip(bounds, bounds[1:])]
        for w in np.unique(words[odd]).tolist():
            parts = []
            for place, i in zip(places[bounds[w] : bounds[w + 1]], ids[bounds[w] : bounds[w + 1]]):
                parts.extend([self.byte_ids[b] for b in text[place - 1].encode()] if i == self.other else [i])
            out[w] = np.array(parts, dtype="<u4").tobytes()
        return out

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text, as little-endian unsigned 32-bit integers."""
        if len(self._known) > CACHE_WORDS:
            self._known.clear()
        split = [_UNITS.findall(" " + x) if x else [] for x in texts]
        self.learn(list(set().union(*split).difference(self._known)))
        known = self._known
        out = [b"".join([known[u] for u in units]) for units in split]
        for unit in [u for u in known if len(u) > CACHE_CHARS]:
            del known[unit]
        return out

    def decode(self, ids: bytes) -> str:
        """The text of some ids."""
        text = self.text
        return b"".join([text[i] for i in np.frombuffer(ids, dtype="<u4").tolist()])[1:].decode(errors="replace")


def suffix_array(codes: np.ndarray, depth: int) -> np.ndarray:
    """Positions of a text in the order of what follows them, as far as ``depth`` characters.

    As many characters as fit into one number are compared first. Then prefix
    doubling: positions ranked by n characters are ranked by 2n with the rank of
    the position n further on.
    """
    used = np.zeros(int(codes.max()) + 1, dtype=np.int64)
    used[codes] = 1
    letters = np.cumsum(used)[codes]
    bits = int(letters.max()).bit_length()
    n = min(62 // bits, depth)
    key = np.zeros(len(codes), dtype=np.int64)
    for i in range(min(n, len(codes))):
        key[: len(codes) - i] |= letters[i:] << (bits * (n - 1 - i))
    while True:
        order = np.argsort(key)
        if n >= depth:
            return order
        ordered = key[order]
        rank = np.empty(len(codes), dtype=np.int64)
        rank[order] = np.cumsum(np.r_[True, ordered[1:] != ordered[:-1]])
        key = rank * (len(codes) + 1)
        key[:-n] += rank[n:]
        n *= 2


def relax(
    codes: np.ndarray, start: np.ndarray, end: np.ndarray, piece: np.ndarray, pieces: Pieces
) -> tuple[np.ndarray, np.ndarray]:
    """Last piece of the path to each position, and where that piece starts.

    Words are apart, so the n-th characters of all words are relaxed together.
    """
    begins = np.r_[0, np.flatnonzero(codes == 0)[:-1] + 1]
    depth = np.arange(len(codes) + 1)
    depth -= np.repeat(begins, np.diff(np.r_[begins, len(codes)]))[np.minimum(depth, len(codes) - 1)]
    last = np.full(len(codes) + 1, pieces.other)
    back = np.arange(-1, len(codes))
    last_depth = depth[end]
    order = np.argsort(last_depth, kind="stable")
    bounds = np.searchsorted(last_depth[order], np.arange(1, int(last_depth.max(initial=0)) + 2)).tolist()
    first = depth[start] == 0
    del last_depth
    for a, b in zip(bounds, bounds[1:]):
        some = order[a:b]
        good = first[some].copy()
        rest = np.flatnonzero(~good)
        good[rest] = pieces.adjoining(last[start[some[rest]]], piece[some[rest]])
        some = some[good]
        last[end[some]] = piece[some]
        back[end[some]] = start[some]
    return last, back


@lru_cache(maxsize=2)
def pieces_of(path: str) -> Pieces:
    """The prepared vocabulary of a model file, loaded once per Python process."""
    return Pieces(path)


def encode_text(text: Column, model: str) -> Column:
    """Piece ids of a text column as a struct.

    ``token_ids`` are little-endian unsigned 32-bit integers, and ``exact`` says
    whether they decode to the same text. NULL and the empty text have no ids.
    """
    kind = pa.struct([("token_ids", pa.binary()), ("exact", pa.bool_())])

    def run(texts: pa.Array) -> pa.Array:
        pieces = pieces_of(model)
        out: list[dict] = []
        for lo in range(0, len(texts), 500):
            block = [x or "" for x in texts.slice(lo, 500).to_pylist()]
            out.extend({"token_ids": i, "exact": pieces.decode(i) == x} for i, x in zip(pieces.encode(block), block))
        return pa.array(out, type=kind)

    return F.arrow_udf(run, "struct<token_ids: binary, exact: boolean>").asNondeterministic()(text.cast("string"))


def decode_ids(ids: Column, model: str) -> Column:
    """Text of a column of piece ids. NULL gives the empty text."""

    def run(values: pa.Array) -> pa.Array:
        return pa.array([pieces_of(model).decode(x or b"") for x in values.to_pylist()], type=pa.string())

    return F.arrow_udf(run, "string").asNondeterministic()(ids)


def encode_documents(docs: DataFrame, model: str) -> DataFrame:
    """``docs`` with ``token_ids`` of ``text`` and ``exact``, in place of columns of these names.

    Repeated rows are encoded each; an empty table gives no rows.
    """
    others = [c for c in docs.columns if c not in ("token_ids", "exact")]
    return docs.select("*", encode_text(F.col("text"), model).alias("_e")).select(*others, "_e.token_ids", "_e.exact")
