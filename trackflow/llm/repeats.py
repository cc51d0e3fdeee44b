"""Which 64-bit hashes occur more than once in a corpus, told to every block of rows that holds them.

A row per hash would cost tens of bytes each. Here every block of rows sends each of its
distinct hashes once, sorted and packed by hash range, and gets back only those that occur
again in its own rows or in another block. A hash that all documents share is therefore
sent once per block, whatever its count, and hash ranges are equally full.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackflow.llm.words import chunks, contains
from trackflow.session import run_dir

#: Consecutive rows that exchange their hashes as one block.
BLOCK_ROWS = 256
#: Hashes that one range should hold, so that a task's memory does not grow with the corpus.
RANGE_HASHES = 1 << 21


def stage(docs: DataFrame, text: str = "text") -> DataFrame:
    """Write the rows to the shared folder with a row number: ``row, block, text, other``.

    ``other`` holds the remaining columns by position, so no input name can clash. Row
    numbers come from the written files, so every later read, also after a lost executor,
    sees the same ones.
    """
    spark = docs.sparkSession
    rest = [F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(c for c in docs.columns if c != text)]
    path = run_dir(spark, "staged-texts")
    docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(f"`{text}`").cast("string").alias("text"),
        F.struct(*rest, F.lit(0).alias("pad")).alias("other"),
    ).write.option("compression", "zstd").parquet(path)
    return spark.read.parquet(path).withColumn("block", F.floor(F.col("row") / BLOCK_ROWS).cast("bigint"))


def unstaged(docs: DataFrame, staged: DataFrame, text: str, *more: str) -> DataFrame:
    """The columns of docs in their order, from staged rows, then ``more``, which replace any of the same name."""
    rest = [c for c in docs.columns if c != text]
    value = {c: F.col(f"other.c{i}") for i, c in enumerate(rest)} | {text: F.col("text")}
    return staged.select(*[value[c].alias(c) for c in docs.columns if c not in more], *more)


def pack(hashes: np.ndarray) -> bytes:
    """Sorted hashes as byte planes: their leading bytes hardly change, which compresses well."""
    return np.ascontiguousarray(hashes.astype(">u8").view(np.uint8).reshape(-1, 8).T).tobytes()


def unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(packed, np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view(">u8").ravel().astype(np.uint64)


def ranges_for(hashes: int) -> int:
    """Number of hash ranges, a power of two, for about so many hashes in all."""
    return 1 << max(4, math.ceil(math.log2(max(1, hashes) / RANGE_HASHES)))


def repeated(staged: DataFrame, hashes_of: Callable[[pa.Array], np.ndarray], ranges: int) -> DataFrame:
    """``block, hashes``: for each block, its hashes that occur more than once in all, in packed parts.

    hashes_of takes a run of texts of one block and returns their hashes, one per
    occurrence that counts.
    """
    bits = int(math.log2(ranges))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = batch.column("block").to_numpy()
            cuts = np.flatnonzero(np.diff(blocks)) + 1
            for at, to in chunks(batch.column("text"), cuts):
                hashes = np.sort(hashes_of(batch.column("text").slice(at, to - at)))
                if not len(hashes):
                    continue
                new = np.ones(len(hashes), bool)
                new[1:] = hashes[1:] != hashes[:-1]
                once = hashes[new]
                again = np.diff(np.append(np.flatnonzero(new), len(hashes))) > 1
                part = once >> np.uint64(64 - bits)
                begin = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
                full = list(zip(part[begin].tolist(), begin, np.append(begin[1:], len(once)), strict=True))
                yield pa.record_batch(
                    {
                        "part": pa.array([k for k, _, _ in full], pa.int32()),
                        "block": pa.array([int(blocks[at])] * len(full), pa.int64()),
                        "hashes": pa.array([pack(once[a:b]) for _, a, b in full], pa.binary()),
                        "again": pa.array([np.packbits(again[a:b]).tobytes() for _, a, b in full], pa.binary()),
                    }
                )

    def match(table: pa.Table) -> pa.Table:
        sent = [unpack(x.as_buffer()) for x in table.column("hashes")]
        again = [
            h[np.unpackbits(np.frombuffer(x.as_buffer(), np.uint8), count=len(h)).astype(bool)]
            for h, x in zip(sent, table.column("again"), strict=True)
        ]
        every = np.concatenate(sent)
        every.sort()
        twice = np.unique(np.concatenate([every[1:][every[1:] == every[:-1]], *again]))
        found = [h[contains(twice, h)] for h in sent]
        keep = [i for i, h in enumerate(found) if len(h)]
        return pa.table(
            {
                "block": table.column("block").take(pa.array(keep, pa.int64())),
                "hashes": pa.array([pack(found[i]) for i in keep], pa.binary()),
            }
        )

    sent = staged.select("block", "text").mapInArrow(send, "part int, block bigint, hashes binary, again binary")
    return sent.groupBy("part").applyInArrow(match, "block bigint, hashes binary")


def gathered(parts: pa.Table) -> np.ndarray:
    """All hashes of one block, ordered."""
    found = [unpack(x.as_buffer()) for x in parts.column("hashes")]
    return np.unique(np.concatenate(found)) if found else np.zeros(0, np.uint64)
