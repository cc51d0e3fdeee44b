"""Byte-level BPE by prefix tables, and its decoding.

The BPE encoding of a byte string ends in exactly one token that is valid there: one that
the encoding of the bytes before it can be followed by. A table with that last token for
every prefix therefore holds the encoding of all prefixes. Appending bytes only adds
entries, and an edit needs new entries from its place on.

Two tokens can follow each other if no merge across their border would come first while
both are built up; only the tokens' outer parts next to the border matter.
"""

from __future__ import annotations

import base64
import functools
from array import array
from collections.abc import Iterable
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackflow.llm.words import mix, prefix_sums, stretch_hashes, text_bytes

#: Pieces that are encoded separately: endings, letters, digits, other signs, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bytes of a piece up to which its table is filled side by side with others.
LONG = 40
SIDE_BY_SIDE = 1 << 13
#: Encoded pieces that a worker remembers before it starts anew.
REMEMBERED = 600_000


class Vocabulary:
    """Tokens by rank; a merge's rank is that of its result, and parts rank before the whole."""

    def __init__(self, ranks: dict[bytes, int], split: str = SPLIT):
        self.ranks = ranks
        self.split = regex.compile(split)
        self.longest = max(map(len, ranks))
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.lengths = np.array([len(t) for t in self.tokens])
        size = sum(map(len, ranks))
        data = np.frombuffer(b"".join(ranks), np.uint8)
        ends = np.cumsum([len(t) for t in ranks])
        hashes = stretch_hashes(data, np.append(0, ends[:-1]), ends) if size else np.zeros(0, np.uint64)
        order = np.argsort(hashes)
        self._hashes, self._ranks = hashes[order], np.array(list(ranks.values()), np.int64)[order]
        self._slots = np.searchsorted(self._hashes >> np.uint64(44), np.arange((1 << 20) + 1, dtype=np.uint64))
        self._crowd = int(np.diff(self._slots).max())
        # What follows() gave for recent pairs, each in the place that its hash says.
        self._pairs, self._fits = np.full(1 << 22, -1, np.int64), np.zeros(1 << 22, bool)
        self._left: dict[int, list[tuple[bytes, float]]] = {}
        self._right: dict[int, list[tuple[bytes, float]]] = {}

    def _halves(self, token: bytes) -> tuple[bytes, bytes]:
        """The two parts whose merge makes the token: what merging gives short of that merge."""
        parts, limit = [token[i : i + 1] for i in range(len(token))], self.ranks[token]
        while len(parts) > 2:
            rank, i = min((self.ranks.get(a + b, limit), i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)))
            if rank >= limit:
                raise ValueError(f"no merges lead to the token {token!r}")
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts[0], parts[1]

    def _edge(self, rank: int, side: int) -> list[tuple[bytes, float]]:
        """The parts that lie at one end of a token while it is built, each with the rank that ends it."""
        known = self._right if side else self._left
        if rank not in known:
            part, until, edge = self.tokens[rank], float("inf"), []
            while True:
                edge.append((part, until))
                if len(part) == 1:
                    break
                until = self.ranks[part]
                part = self._halves(part)[side]
            known[rank] = edge
        return known[rank]

    def follows(self, before: int, after: int) -> bool:
        """Whether the encoding of the two tokens' joined bytes is these two tokens."""
        ranks = self.ranks
        left, right = self._edge(before, 1), self._edge(after, 0)
        i, j = len(left) - 1, len(right) - 1
        while True:
            (a, a_until), (b, b_until) = left[i], right[j]
            merged = ranks.get(a + b)
            # Of equal merges the leftmost comes first.
            if merged is not None and merged < a_until and merged <= b_until:
                return False
            if i == 0 and j == 0:
                return True
            if a_until <= b_until:
                i -= 1
            else:
                j -= 1


    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The rank of the token with each hash, or -1."""
        found = np.full(len(hashes), -1, np.int64)
        at = self._slots[hashes >> np.uint64(44)]
        for _ in range(self._crowd):
            same = self._hashes[np.minimum(at, len(self._hashes) - 1)] == hashes
            found[same] = self._ranks[at[same]]
            at += 1
        return found

    def follow(self, before: np.ndarray, after: np.ndarray) -> np.ndarray:
        """follows() for many pairs."""
        pairs = before << 32 | after
        places = (mix(pairs.view(np.uint64)) >> np.uint64(42)).astype(np.int64)
        fits, new = self._fits[places], self._pairs[places] != pairs
        if new.any():
            asked, back = np.unique(pairs[new], return_inverse=True)
            given = np.array([self.follows(p >> 32, p & 0xFFFFFFFF) for p in asked.tolist()])
            fits[new] = given[back]
            self._pairs[places[new]], self._fits[places[new]] = pairs[new], fits[new]
        return fits


@functools.cache
def vocabulary(ranks: bytes) -> Vocabulary:
    """From the lines of a rank file: a token in base 64 and its rank."""
    return Vocabulary({base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())})


class Prefixes:
    """The last token of every prefix of a byte string, which can grow and be cut back."""

    def __init__(self, words: Vocabulary, data: bytes = b""):
        self.words, self.data, self.last = words, b"", []
        self.append(data)

    def append(self, more: bytes) -> None:
        words, last, at = self.words, self.last, len(self.data)
        data = self.data = self.data + more
        ranks, follows, longest = words.ranks, words.follows, words.longest
        for end in range(at + 1, len(data) + 1):
            for start in range(max(0, end - longest), end):
                token = ranks.get(data[start:end])
                if token is not None and (start == 0 or follows(last[start - 1], token)):
                    last.append(token)
                    break
            else:
                raise ValueError(f"the vocabulary lacks the byte {data[end - 1]}")

    def cut(self, length: int) -> None:
        """Keep the first bytes only; append() then encodes what follows an edit."""
        self.data = self.data[:length]
        del self.last[length:]

    def ids(self) -> list[int]:
        out, at = [], len(self.data)
        while at:
            out.append(self.last[at - 1])
            at -= len(self.words.tokens[out[-1]])
        return out[::-1]


def encode_pieces(words: Vocabulary, pieces: list[bytes]) -> list[bytes]:
    """The ids of each piece as 32-bit integers, the prefix tables of all short pieces being filled side by side."""
    out: list = [None] * len(pieces)
    short = []
    for i, piece in enumerate(pieces):
        whole = words.ranks.get(piece)
        if whole is not None:
            out[i] = np.array([whole], np.int32).tobytes()
        elif len(piece) > LONG:
            out[i] = np.array(Prefixes(words, piece).ids(), np.int32).tobytes()
        else:
            short.append(i)
    short.sort(key=lambda i: -len(pieces[i]))
    for at in range(0, len(short), SIDE_BY_SIDE):
        some = short[at : at + SIDE_BY_SIDE]
        for i, ids in zip(some, _fill(words, [pieces[i] for i in some]), strict=True):
            out[i] = ids
    return out


def _fill(words: Vocabulary, pieces: list[bytes]) -> list[bytes]:
    """The ids of pieces ordered from long to short."""
    sizes = np.array([len(piece) for piece in pieces])
    longest, n = int(sizes[0]), len(pieces)
    data = np.frombuffer(b"".join(piece.ljust(longest, b"\0") for piece in pieces), np.uint8).reshape(n, longest)
    sums, inverse = prefix_sums(data)
    last = np.zeros((n, longest + 1), np.int64)
    for end in range(1, longest + 1):
        todo = np.arange(int((sizes >= end).sum()))
        for start in range(end):
            tokens = words.find(mix((sums[todo, end] - sums[todo, start]) * inverse[start]))
            fits = tokens >= 0
            if start:
                at = np.flatnonzero(fits)
                fits[at] = words.follow(last[todo[at], start], tokens[at])
            last[todo[fits], end] = tokens[fits]
            todo = todo[~fits]
            if not len(todo):
                break
        else:
            raise ValueError(f"the vocabulary lacks the byte {data[todo[0], end - 1]}")
    # Walk back from each end; the tokens met are the encoding.
    met = np.zeros(last.shape, bool)
    left, at = np.arange(n), sizes.copy()
    while len(left):
        met[left, at] = True
        at = at - words.lengths[last[left, at]]
        left, at = left[at > 0], at[at > 0]
    ids = last[met].astype(np.int32).tobytes()
    ends = (4 * np.cumsum(met.sum(1))).tolist()
    return [ids[a:b] for a, b in zip([0, *ends], ends, strict=False)]


class _Numbers(dict):
    """Numbers pieces from 0 in the order they are first asked for."""

    def __missing__(self, piece: str) -> int:
        self[piece] = number = len(self)
        return number


class _Pieces:
    """Encoded pieces that a worker remembers, as stretches of one array."""

    def __init__(self, words: Vocabulary):
        self.words = words
        self.known = _Numbers()
        self.ids = array("i")
        self.ends = array("q", [0])

    def numbers(self, pieces: Iterable[str]) -> list[int]:
        """The number of each piece; new ones are encoded."""
        before = len(self.known)
        numbers = list(map(self.known.__getitem__, pieces))
        new = [piece.encode() for piece in islice(self.known, before, None)]
        for ids in encode_pieces(self.words, new):
            self.ids.frombytes(ids)
            self.ends.append(len(self.ids))
        return numbers


_workers: dict[int, _Pieces] = {}


def _encoded(texts: pa.Array, words: Vocabulary) -> pa.Array:
    have = _workers.get(id(words))
    if have is None or len(have.known) > REMEMBERED:
        have = _workers[id(words)] = _Pieces(words)
    found = [words.split.findall(text or "") for text in texts.to_pylist()]
    counts = [len(row) for row in found]
    places = have.numbers(chain.from_iterable(found))
    place = np.array(places, np.int64)
    ends = np.frombuffer(have.ends, np.int64)
    size = ends[place + 1] - ends[place]
    upto = np.concatenate([[0], np.cumsum(size)])
    ids = np.frombuffer(have.ids or array("i", [0]), np.int32)[np.repeat(ends[place] - upto[:-1], size) + np.arange(upto[-1])]
    borders = upto[np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])]
    return pa.ListArray.from_arrays(pa.array(borders, pa.int32()), pa.array(ids, pa.int32()))


def encode(text: Column, ranks: bytes) -> Column:
    """The token ids of each text, as ``array<int>``; null and empty texts have none.

    ranks is the content of a rank file. No special tokens are recognised: their strings are
    ordinary text.
    """

    def run(texts: pa.Array) -> pa.Array:
        words = vocabulary(ranks)
        parts = [_encoded(texts.slice(at, 256), words) for at in range(0, len(texts), 256)]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

    return F.arrow_udf(run, "array<int>")(text)


def decode(ids: Column, ranks: bytes) -> Column:
    """The bytes that token ids stand for."""

    def run(rows: pa.Array) -> pa.Array:
        tokens = pa.array(vocabulary(ranks).tokens, pa.binary())
        data, offsets = text_bytes(tokens)
        parts = []
        for at in range(0, len(rows), 256):
            part = rows.slice(at, 256)
            flat = part.flatten().to_numpy()
            size = np.diff(offsets)[flat]
            upto = np.concatenate([[0], np.cumsum(size)])
            whole = data[np.repeat(offsets[flat] - upto[:-1], size) + np.arange(upto[-1])]
            count = part.value_lengths().fill_null(0).to_numpy()
            ends = upto[np.concatenate([[0], np.cumsum(count)])].astype(np.int32)
            parts.append(pa.Array.from_buffers(pa.binary(), len(part), [None, pa.py_buffer(ends), pa.py_buffer(whole)]))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.binary())

    return F.arrow_udf(run, "binary")(ids)


def encode_documents(docs: DataFrame, ranks: bytes, text: str = "text") -> DataFrame:
    """The documents with ``ids`` in place of their text; an input column ``ids`` is replaced."""
    rest = [F.col(f"`{c}`") for c in docs.columns if c not in (text, "ids")]
    return docs.select(*rest, encode(F.col(f"`{text}`").cast("string"), ranks).alias("ids"))
