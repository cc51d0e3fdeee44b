"""Quality rules for texts, with lines judged by how many documents of their host carry them.

Menus, notices and footers repeat across a host's documents. Lines are normalised and hashed,
each host's documents are counted per line, and lines in too many of them are removed. A
document that has too little left is rejected.

Texts are read once. All later steps use a small table of line hashes, and lines that many
documents share are counted before they are shuffled.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackflow.llm.words import (
    FOLDED_WORDS,
    WORDS,
    byte_values,
    chunks,
    contains,
    covered,
    mix,
    scan,
    scan_bytes,
    sequences,
)
from trackflow.session import run_dir

SYMBOLS = b"#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
LINES = "array<struct<line:int,hash:bigint,words:int,first:boolean>>"
_LINE_VALUES = byte_values().copy()
_LINE_VALUES[_LINE_VALUES == 0] = mix(np.arange(300, 306, dtype=np.uint64))
_LINE_VALUES[ord("\n")] = 0


def text_counts(text: Column) -> Column:
    """A struct of the counts named in COUNTS, and ``lines``: every line with a word.

    Words part at space and ASCII white space, lines at \\n. word_chars counts the characters
    in words, n_symbols those of SYMBOLS, n_dup_lines the lines with a word that equal an
    earlier line, n_repeat_words the words in runs of 5 that the text holds more than once.
    A line's hash takes its words lower-cased (A-Z), whatever the white space; ``first``
    marks the first line of its hash in the text. A null text counts as empty.
    """

    def count(texts: pa.Array) -> pa.Array:
        parts = [_count(texts.slice(at, to - at)) for at, to in chunks(texts)]
        return pa.concat_arrays(parts) if parts else _count(texts)

    return F.arrow_udf(count, f"struct<{','.join(f'{c}:bigint' for c in COUNTS)},lines:{LINES}>")(text)


def _first_of_each(keys: np.ndarray) -> np.ndarray:
    """True at the first place of each distinct key."""
    first = np.zeros(len(keys), bool)
    first[np.unique(keys, return_index=True)[1]] = True
    return first


def _count(texts: pa.Array) -> pa.Array:
    n = len(texts)
    words = scan(texts, WORDS)
    data, of = words.data, words.texts()
    own = mix(np.arange(1, n + 1, dtype=np.uint64))
    characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    symbols = np.concatenate([[0], np.cumsum(np.isin(data, np.frombuffer(SYMBOLS, np.uint8)))])
    starts, runs = sequences(words.hashes, words.first, 5)
    runs ^= own[of[starts]]
    ordered = np.sort(runs)
    twice = covered(starts[contains(ordered[1:][ordered[1:] == ordered[:-1]], runs)], 5, len(of))
    lines = scan_bytes(data, words.offsets, _LINE_VALUES)
    begin, end = np.searchsorted(words.starts, lines.starts), np.searchsorted(words.starts, lines.ends)
    real = end > begin
    text_of, begin, end = lines.texts()[real], begin[real], end[real]
    same = ~_first_of_each(lines.hashes[real] ^ own[text_of])
    number = np.concatenate([[0], np.cumsum(data == 10)])
    number = number[lines.starts[real]] - number[words.offsets[text_of]]
    # A line's normal form is the sequence of its lower-cased words.
    folded = scan(texts, FOLDED_WORDS).hashes
    place = np.arange(len(folded)) - np.repeat(begin, end - begin) if len(begin) else np.zeros(0, int)
    sums = np.add.reduceat(mix(folded + place.astype(np.uint64)), begin) if len(begin) else np.zeros(0, np.uint64)
    hashes = mix(sums)
    total = lambda weights, at: np.bincount(at, weights, n).astype(np.int64)
    values = [
        words.counts,
        total(characters[words.ends] - characters[words.starts], of),
        symbols[words.offsets[1:]] - symbols[words.offsets[:-1]],
        total(same, text_of),
        total(twice, of),
    ]
    kept = pa.StructArray.from_arrays(
        [
            pa.array(number, pa.int32()),
            pa.array(hashes.view(np.int64), pa.int64()),
            pa.array(end - begin, pa.int32()),
            pa.array(_first_of_each(hashes ^ own[text_of]), pa.bool_()),
        ],
        ["line", "hash", "words", "first"],
    )
    ends = np.searchsorted(text_of, np.arange(n + 1)).astype(np.int32)
    return pa.StructArray.from_arrays(
        [*(pa.array(v, pa.int64()) for v in values), pa.ListArray.from_arrays(pa.array(ends), kept)], [*COUNTS, "lines"]
    )


def judge(docs: DataFrame, host: str = "source", text: str = "text", min_words: int = 10, max_repeated: int = 20,
          min_documents: int = 20, small_share: float = 0.5, min_left: float = 0.3) -> DataFrame:
    """The documents without their text, with its counts, the lines to remove and a verdict.

    Added columns (an input column of the same name is replaced): those of COUNTS;
    ``base_failed``, true for under min_words words or over max_repeated percent of them in
    repeated runs; ``removed_lines``, numbers from 0 of lines that more than min_documents
    documents of the host carry, to be cut with ``without_lines``; ``kept``, false if
    base_failed or if the other lines have under min_words words or under min_left of all
    words. The limit doesn't rise with the host's size. Small hosts have a lower one: more
    than small_share of their documents, and 3 at least, so that a single copy removes nothing.

    A null host is a host of its own. Each row counts as a document. Null and empty texts
    fail the base rules. An empty table gives an empty table.
    """
    spark = docs.sparkSession
    path = run_dir(spark, "line-hashes")
    rest = [c for c in docs.columns if c != text]
    docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.xxhash64(F.col(f"`{host}`").isNull(), F.col(f"`{host}`")).alias("host"),
        text_counts(F.col(f"`{text}`").cast("string")).alias("counts"),
        F.struct(*[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(rest)]).alias("other"),
    ).write.parquet(path)
    rows = spark.read.parquet(path)
    lines = rows.select("row", "host", F.explode("counts.lines").alias("l")).select("row", "host", "l.*")
    sizes = rows.groupBy("host").agg(F.count(F.lit(1)).alias("documents"))
    frequent = (
        lines.filter("first")
        .groupBy("host", "hash")
        .agg(F.count(F.lit(1)).alias("carriers"))
        .filter(F.col("carriers") > min(min_documents, 2))
        .join(sizes, "host")
        .filter(F.col("carriers") > F.least(F.lit(min_documents), F.greatest(F.lit(2), small_share * F.col("documents"))))
        .select("host", "hash")
    )
    cut = (
        lines.join(frequent, ["host", "hash"])
        .groupBy("row")
        .agg(F.sum("words").alias("cut"), F.sort_array(F.collect_list("line")).alias("removed_lines"))
    )
    n = F.col("counts.n_words")
    failed = (n < min_words) | (100 * F.col("counts.n_repeat_words") > max_repeated * n)
    left = n - F.coalesce("cut", F.lit(0))
    added = {c: F.col(f"counts.{c}") for c in COUNTS} | {
        "base_failed": failed,
        "removed_lines": F.coalesce("removed_lines", F.array().cast("array<int>")),
        "kept": ~failed & (left >= min_words) & (left >= min_left * n),
    }
    return rows.join(cut, "row", "left").select(
        *[F.col(f"other.c{i}").alias(c) for i, c in enumerate(rest) if c not in added],
        *[v.alias(c) for c, v in added.items()],
    )


def without_lines(text: Column, removed: Column) -> Column:
    """The text without the lines of these numbers."""
    lines = F.split(text, "\n", -1)
    return F.array_join(F.filter(lines, lambda _, i: ~F.array_contains(removed, i)), "\n")
