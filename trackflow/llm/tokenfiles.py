"""Token ids of a corpus in compact blocks, in document order.

Ids are cut into blocks of 512. A block stores its minimum and the differences to it, packed
at the width that holds 90% of them; larger ones keep their low bits in place and have their
high bits in an exception list (patched frame of reference). An index of block starts lets
one block be read alone. Blocks are gathered in segments of whole documents, the rows of
Parquet files, with the documents' ids and lengths.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackflow.llm.words import FOLDED_WORDS, chunks, scan, text_bytes

BLOCK = 512
PERCENTILE = 90
#: A control character, which is one token where it stands alone.
MARK = "\x01"
#: Encoded words that a worker remembers before it starts anew.
REMEMBERED = 3_000_000
SLOT_BITS = 22


def pack(ids: np.ndarray) -> bytes:
    """Number of ids; per block its minimum, width, exceptions, start of its bits; bits; exceptions."""
    n = len(ids)
    blocks = -(-n // BLOCK)
    padded = np.full(blocks * BLOCK, ids[-1] if n else 0, np.uint32)
    padded[:n] = ids
    rows = padded.reshape(blocks, BLOCK)
    least = rows.min(1) if blocks else np.zeros(0, np.uint32)
    rows = rows - least[:, None]
    nth = BLOCK * PERCENTILE // 100
    high = np.partition(rows, nth, 1)[:, nth]
    width = np.ceil(np.log2(high.astype(np.float64) + 1)).astype(np.uint8)
    over = (rows >> width[:, None].astype(np.uint32)).astype(np.uint32) * (width[:, None] < 32)
    block, place = np.nonzero(over)
    starts = np.concatenate([[0], np.cumsum(width.astype(np.int64) * (BLOCK // 8))])
    bits = np.zeros(starts[-1], np.uint8)
    for w in np.unique(width[width > 0]):
        at = np.flatnonzero(width == w)
        full = 16 if w <= 16 else 32
        planes = np.unpackbits(rows[at].astype(f">u{full // 8}").view(np.uint8), axis=1).reshape(len(at), BLOCK, full)
        packed = np.packbits(planes[:, :, full - w :].reshape(len(at), -1), axis=1)
        bits[starts[at][:, None] + np.arange(packed.shape[1])] = packed
    return b"".join(
        x.tobytes()
        for x in (
            np.array([n, len(block)], "<u4"),
            least.astype("<u4"),
            width,
            np.bincount(block, minlength=blocks).astype("<u2"),
            starts[:-1].astype("<u4"),
            place.astype("<u2"),
            over[block, place].astype("<u4"),
            bits,
        )
    )


def unpack(data: bytes, only: int | None = None) -> np.ndarray:
    """All ids, or those of one block, whose bits alone are then read."""
    n, exceptions = np.frombuffer(data, "<u4", 2).tolist()
    blocks, at = -(-n // BLOCK), 8

    def read(kind: str, count: int) -> np.ndarray:
        nonlocal at
        out = np.frombuffer(data, kind, count, at)
        at += out.nbytes
        return out

    least, width, patched, starts = read("<u4", blocks), read("u1", blocks), read("<u2", blocks), read("<u4", blocks)
    place, over = read("<u2", exceptions), read("<u4", exceptions)
    bits = np.frombuffer(data, np.uint8, offset=at)
    chosen = np.arange(blocks) if only is None else np.array([only])
    rows = np.zeros((len(chosen), BLOCK), np.uint32)
    for w in np.unique(width[chosen][width[chosen] > 0]):
        here = np.flatnonzero(width[chosen] == w)
        packed = bits[starts[chosen[here]].astype(np.int64)[:, None] + np.arange(int(w) * (BLOCK // 8))]
        full = 16 if w <= 16 else 32
        planes = np.zeros((len(here), BLOCK, full), np.uint8)
        planes[:, :, full - w :] = np.unpackbits(packed, axis=1).reshape(len(here), BLOCK, w)
        rows[here] = np.packbits(planes, axis=2).view(f">u{full // 8}")[:, :, 0]
    block = np.repeat(np.arange(blocks), patched)
    mine = slice(None) if only is None else block == only
    row = block[mine] if only is None else np.zeros(int(mine.sum()), int)
    rows[row, place[mine]] |= over[mine] << width[block[mine]].astype(np.uint32)
    rows += least[chosen][:, None]
    return rows.ravel()[: n if only is None else max(0, n - only * BLOCK)]


class _Grown:
    """An array that takes more values at its end without a copy each time."""

    def __init__(self, values: np.ndarray):
        self.room, self.size = values, len(values)

    def add(self, values: np.ndarray) -> None:
        size = self.size + len(values)
        if size > len(self.room):
            self.room = np.concatenate([self.room[: self.size], np.empty(size, self.room.dtype)])
        self.room[self.size : size] = values
        self.size = size


class _Words:
    """Encoded words that a worker remembers.

    Each word has a number and a stretch of one array of ids. A table finds the number by the
    word's hash; of two words in one slot, the later one is kept, and the other is encoded
    again when it comes back. Word 0 is the closing id.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.tokenizer.encode_special_tokens = True
        (self.mark,) = self._ids(MARK)
        self.forget()

    def forget(self) -> None:
        self.hashes, self.numbers = np.zeros(1 << SLOT_BITS, np.uint64), np.zeros(1 << SLOT_BITS, np.int32)
        self.ids, self.ends = _Grown(np.zeros(1, np.uint32)), _Grown(np.array([0, 1], np.int64))

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)

    def _learn(self, words: list[bytes]) -> np.ndarray:
        """Encode new words together, with a mark after each; those that hold the mark go alone. Gives their numbers."""
        mark = MARK.encode()
        odd = [i for i, w in enumerate(words) if mark in w]
        plain = np.delete(np.arange(len(words)), odd)
        parts = [b"".join(words[i] + b" " + mark + b" " for i in plain[at : at + 1000]) for at in range(0, len(plain), 1000)]
        ids = np.concatenate([np.zeros(0, np.uint32), *(self._ids(part.decode()) for part in parts)])
        closing = ids == self.mark
        alone = [self._ids(words[i].decode()) for i in odd]
        sizes = np.append(np.diff(np.flatnonzero(closing), prepend=-1) - 1, np.array([len(x) for x in alone], np.int64))
        numbers = np.empty(len(words), np.int32)
        numbers[np.append(plain, np.array(odd, np.int64))] = self.ends.size - 1 + np.arange(len(words))
        self.ends.add(self.ids.size + np.cumsum(sizes))
        self.ids.add(np.concatenate([ids[~closing], *alone]))
        return numbers

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each text's closed by end_id, and the number of each text's ids."""
        held = text_bytes(texts)[0].tobytes()
        special = [s for s in self.special if s.encode() in held]
        return self._encode_with_special(texts, end_id, special) if special else self._encode_words(texts, end_id)

    def _encode_with_special(self, texts: pa.Array, end_id: int, special: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """As encode(); texts that hold special strings are encoded whole, as these can split words."""
        holds = np.any([pc.fill_null(pc.match_substring(texts, s), False).to_numpy(zero_copy_only=False) for s in special], axis=0)
        ids, sizes = self._encode_words(pc.if_else(pa.array(holds), pa.scalar("", texts.type), texts), end_id)
        parts = np.split(ids, np.cumsum(sizes)[:-1])
        self.tokenizer.encode_special_tokens = False
        for i in np.flatnonzero(holds):
            parts[i] = np.append(self._ids(texts[i].as_py()), np.uint32(end_id))
        self.tokenizer.encode_special_tokens = True
        return np.concatenate(parts), np.array([len(part) for part in parts], np.int64)

    def _encode_words(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        if self.ends.size > REMEMBERED:
            self.forget()
        words = scan(texts, FOLDED_WORDS, part_signs=True)
        slots = (words.hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
        numbers = self.numbers[slots]
        missed = np.flatnonzero(self.hashes[slots] != words.hashes)
        if len(missed):
            new, first, back = np.unique(words.hashes[missed], return_index=True, return_inverse=True)
            at = missed[first]
            data = words.data.tobytes()
            learned = self._learn([data[a:b] for a, b in zip(words.starts[at].tolist(), words.ends[at].tolist(), strict=True)])
            numbers[missed] = learned[back]
            last = len(new) - 1 - np.unique(slots[at][::-1], return_index=True)[1]
            self.hashes[slots[at[last]]], self.numbers[slots[at[last]]] = new[last], learned[last]
        self.ids.room[0] = end_id
        numbers = np.insert(numbers, words.first[1:], 0)
        begin = self.ends.room[numbers]
        size = self.ends.room[numbers + 1] - begin
        upto = np.concatenate([[0], np.cumsum(size)])
        ids = self.ids.room[np.repeat(begin - upto[:-1], size) + np.arange(upto[-1])]
        return ids, np.diff(upto[words.first + np.arange(len(words.first))])


_workers: dict[str, _Words] = {}


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, id_column: str = "doc_id",
                      text: str = "text") -> None:
    """Encode all texts and write their ids in ascending order of id_column (nulls first).

    tokenizer is the path of a tokenizer file, readable on every executor. It must drop white
    space, ignore case, and join no characters across it or between an ASCII letter or digit and an ASCII
    sign after it, so that each distinct word needs encoding only once.
    Special tokens are recognised where a text spells them, and none are added; end_id closes each document. Null and empty texts
    are just end_id. Rows that share an id follow each other, ordered by a hash of their text.
    """

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number = TaskContext.get().partitionId(), 0
        if tokenizer not in _workers:
            _workers[tokenizer] = _Words(tokenizer)
        for batch in batches:
            for at, to in chunks(batch.column("text")):
                ids, sizes = _workers[tokenizer].encode(batch.column("text").slice(at, to - at), end_id)
                yield pa.record_batch(
                    {
                        "part": pa.array([part], pa.int32()),
                        "segment": pa.array([number], pa.int64()),
                        "n_tokens": pa.array([len(ids)], pa.int64()),
                        "ids": pa.ListArray.from_arrays(pa.array([0, to - at], pa.int32()), batch.column("id").slice(at, to - at)),
                        "sizes": pa.array([sizes], pa.list_(pa.int64())),
                        "blocks": pa.array([pack(ids)], pa.binary()),
                    }
                )
                number += 1

    kind = dict(docs.dtypes)[id_column]
    rows = docs.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text}`").cast("string").alias("text"))
    tie = F.xxhash64("text")
    ordered = rows.repartitionByRange("id", tie, F.monotonically_increasing_id()).sortWithinPartitions("id", tie)
    ordered.mapInArrow(
        segments, f"part int, segment bigint, n_tokens bigint, ids array<{kind}>, sizes array<bigint>, blocks binary"
    ).write.parquet(path)


def read_token_files(spark: SparkSession, path: str, id_column: str = "doc_id") -> DataFrame:
    """Every document's id, ``start`` (ids before it in all) and ``tokens``, its ids as little-endian 32-bit integers."""
    rows = spark.read.parquet(path)
    parts = rows.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    # One row for each written part, whatever the number of documents.
    before = F.sum("total").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("part", F.coalesce(before, F.lit(0)).alias("before"))
    within = F.sum("n_tokens").over(Window.partitionBy("part").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1))
    starts = rows.select("part", "segment", F.coalesce(within, F.lit(0)).alias("within")).join(parts, "part")
    placed = rows.join(starts.select("part", "segment", (F.col("before") + F.col("within")).alias("start")), ["part", "segment"])

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                ids = unpack(batch.column("blocks")[i].as_buffer()).astype("<u4")
                ends = np.concatenate([[0], np.cumsum(batch.column("sizes")[i].values.to_numpy())])
                tokens = pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer((4 * ends).astype(np.int32)), pa.py_buffer(ids)])
                start = pa.array(ends[:-1] + batch.column("start")[i].as_py(), pa.int64())
                yield pa.record_batch({id_column: batch.column("ids")[i].values, "start": start, "tokens": tokens})

    kind = dict(rows.dtypes)["ids"].removeprefix("array<").removesuffix(">")
    return placed.select("ids", "sizes", "blocks", "start").mapInArrow(documents, f"`{id_column}` {kind}, start bigint, tokens binary")
