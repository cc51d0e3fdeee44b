"""Token counts of texts, with a lasting cache so that no text is encoded twice.

The cache is a Parquet folder with one sub-folder per tokenizer version, the digest of the
tokenizer's file and of the library that reads it. There, each row holds the digest of one
text and its number of tokens. A run joins its texts to the cache by digest, encodes only
distinct texts that the cache lacks, adds these, and reads all counts from there.

Tokenizers that part words before merging bytes need not see a word twice either: texts are
cut where no token can reach across, and workers remember the count of every piece.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackflow.llm.words import PLAIN, SIGNS, chunks, stretch_hashes, text_bytes
from trackflow.session import shared_dir

#: Pieces whose counts a worker remembers before it starts anew.
REMEMBERED = 2_000_000
COUNTS = "digest binary, n_tokens bigint"


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where texts can be cut without changing their byte-level tokens.

    A token holds white space only at its start, and letters or digits never with a sign
    after them. So a cut is safe between a visible character and a space or line feed, and
    between an ASCII letter or digit and an ASCII sign.
    """
    before, after = data[:-1], data[1:]
    visible = (data > 32) & (data < 127)
    # The second byte of U+00C0 to U+07FF, among which there is no white space.
    visible[1:] |= (after >= 0x80) & (before >= 0xC3) & (before <= 0xDF)
    start = np.zeros(len(data), bool)
    start[1:] = visible[:-1] & ((after == 0x20) | (after == 0x0A)) | PLAIN[before] & SIGNS[after]
    start[offsets[:-1][np.diff(offsets) > 0]] = True
    return np.flatnonzero(start)


class _Pieces:
    """Counts by pieces for a byte-level tokenizer of the tokenizers library, and by whole texts for others."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        parts = json.loads(self.tokenizer.to_str())
        splitter = parts["pre_tokenizer"] or {}
        self.by_piece = (
            splitter.get("type") == "ByteLevel" and splitter["use_regex"] and not splitter["add_prefix_space"] and not parts["normalizer"]
        )
        self.special = [t["content"] for t in parts["added_tokens"]]
        self.forget()

    def forget(self) -> None:
        self.hashes, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def _encoded(self, texts: list[str]) -> np.ndarray:
        return np.array([len(e) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)], np.int64)

    def __call__(self, texts: pa.Array) -> np.ndarray:
        if not self.by_piece:
            return self._encoded(texts.to_pylist())
        whole = np.zeros(len(texts), bool)
        for special in self.special:  # a cut could lie within one
            whole |= pc.match_substring(texts, special).to_numpy(zero_copy_only=False)
        out = self._sums(pc.if_else(pa.array(whole), "", texts) if whole.any() else texts)
        if whole.any():
            out[whole] = self._encoded(texts.filter(pa.array(whole)).to_pylist())
        return out

    def _sums(self, texts: pa.Array) -> np.ndarray:
        data, offsets = text_bytes(texts)
        if not len(data):
            return np.zeros(len(texts), np.int64)
        starts = piece_starts(data, offsets)
        ends = np.append(starts[1:], len(data))
        hashes, first, back = np.unique(stretch_hashes(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.hashes) > REMEMBERED:
            self.forget()
        at = np.searchsorted(self.hashes, hashes)
        new = np.flatnonzero(np.append(self.hashes, np.uint64(0))[at] != hashes) if len(self.hashes) else np.arange(len(hashes))
        if len(new):
            raw = data.tobytes()
            counts = self._encoded([raw[a:b].decode() for a, b in zip(starts[first[new]], ends[first[new]], strict=True)])
            self.hashes = np.insert(self.hashes, at[new], hashes[new])
            self.counts = np.insert(self.counts, at[new], counts)
        found = self.counts[np.searchsorted(self.hashes, hashes)][back]
        upto = np.concatenate([[0], np.cumsum(found)])
        return np.diff(upto[np.searchsorted(starts, offsets)])


def _counter(path: str) -> Callable[[pa.Array], np.ndarray]:
    """The number of tokens of each text by the library that the file is for."""
    if not path.endswith(".model"):
        return _Pieces(path)
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    return lambda texts: np.array([len(ids) for ids in model.encode(texts.to_pylist(), num_threads=1)], np.int64)


_workers: dict[str, Callable[[pa.Array], np.ndarray]] = {}


def tokenizer_version(path: str) -> str:
    """A digest that changes with the tokenizer's file and with the library that reads it."""
    if path.endswith(".model"):
        import sentencepiece as library
    else:
        import tokenizers as library
    with open(path, "rb") as f:
        return hashlib.sha256(f"{library.__name__} {library.__version__}\n".encode() + f.read()).hexdigest()


def _stored(spark: SparkSession, place: str) -> DataFrame:
    """The cached counts; none where the folder does not exist yet."""
    try:
        rows = spark.read.schema(COUNTS).parquet(place)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], COUNTS)
    # Runs side by side may have added one text twice.
    return rows.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))


def count_tokens(docs: DataFrame, tokenizer: str, cache: str, text: str = "text") -> DataFrame:
    """The documents with ``n_bytes`` of their text in UTF-8 and ``n_tokens``.

    tokenizer is the path of a file, readable on every executor, for the tokenizers library
    (.json) or sentencepiece (.model). Counts are those of the library without added begin,
    end or special tokens, truncation or padding; special strings inside a text count as the
    library takes them. cache is a folder that all executors share; it need not exist.

    A null text counts as the empty one, which has no tokens. Repeated texts are encoded
    once. An input column with the name of an added one is replaced. An empty table gives an
    empty table and adds nothing to the cache.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    place = f"{cache}/version={tokenizer_version(tokenizer)}"
    content = F.coalesce(F.col(f"`{text}`").cast("string"), F.lit(""))
    rows = docs.select(
        *[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(docs.columns)],
        content.alias("content"),
        F.unhex(F.sha2(content, 256)).alias("digest"),
        F.octet_length(content).cast("bigint").alias("n_bytes"),
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer not in _workers:
            _workers[tokenizer] = _counter(tokenizer)
        for batch in batches:
            texts = batch.column("content")
            counts = [_workers[tokenizer](texts.slice(a, b - a)) for a, b in chunks(texts)]
            yield pa.record_batch({"digest": batch.column("digest"), "n_tokens": pa.array(np.concatenate([np.zeros(0, np.int64), *counts]))})

    # Copies of a text meet before they are sent, so a text that many rows share is sent once per task.
    distinct = rows.groupBy("digest").agg(F.first("content").alias("content"))
    missing = distinct.join(_stored(spark, place), "digest", "left_anti")
    missing.select("digest", "content").mapInArrow(count, COUNTS).write.mode("append").parquet(place)
    added = ["n_bytes", "n_tokens"]
    # Written once more, so that Spark may split the rows of a text that very many share.
    return rows.join(_stored(spark, place).checkpoint(), "digest").select(
        *[F.col(f"c{i}").alias(c) for i, c in enumerate(docs.columns) if c not in added], *added
    )
