"""Removal of long passages that occur more than once in a corpus.

Every run of ``length`` consecutive words of a document is hashed with a rolling
(Rabin-Karp) hash and counted over the corpus. Runs that occur again anywhere, in the same
document too, are marked, marked runs that overlap or touch merge into maximal intervals,
and the words of these intervals are cut out of every document that holds them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackflow.llm.repeats import gathered, ranges_for, repeated, stage, unstaged
from trackflow.llm.words import chunks, contains, covered, scan, sequences

SPANS = "array<struct<start:bigint,end:bigint>>"


def remove_repeated_passages(docs: DataFrame, length: int = 35, text: str = "text") -> DataFrame:
    """The documents without their repeated passages, and what was cut.

    A word is a run of characters other than space and ASCII white space, compared as it
    is. Added columns (an input column of the same name is replaced): ``n_words``,
    ``n_removed`` and ``removed``, the cut intervals as word positions, end exclusive.
    Windows are judged on the input, so all copies of a passage go.

    A null text stays null with no words; texts shorter than ``length`` stay as they are;
    repeated rows are copies like any others, so both lose their long passages; an empty
    table gives an empty table. White space before a cut passage stays in the text.
    """
    staged = stage(docs, text)
    size = staged.agg(F.sum(F.length("text"))).first()[0] or 0
    marks = repeated(staged, lambda texts: _windows(texts, length), ranges_for(size // 6))

    def cut(rows: pa.Table, parts: pa.Table) -> pa.Table:
        known = gathered(parts)
        rows = rows.combine_chunks()
        column = rows.column("text").combine_chunks()
        done = [_cut(column.slice(at, to - at), known, length) for at, to in chunks(column)]
        texts = pa.concat_arrays([x[0] for x in done]) if done else pa.array([], pa.string())
        if column.null_count:
            texts = pc.if_else(column.is_null(), pa.scalar(None, pa.string()), texts)
        return pa.table(
            {
                "text": texts,
                "other": rows.column("other"),
                "n_words": pa.array(np.concatenate([x[1] for x in done]) if done else [], pa.int64()),
                "n_removed": pa.array(np.concatenate([x[2] for x in done]) if done else [], pa.int64()),
                "removed": pa.array([s for x in done for s in x[3]], pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
            }
        )

    other = staged.schema["other"].dataType.simpleString()
    out = (
        staged.select("block", "text", "other")
        .groupBy("block")
        .cogroup(marks.groupBy("block"))
        .applyInArrow(cut, f"text string, other {other}, n_words bigint, n_removed bigint, removed {SPANS}")
    )
    return unstaged(docs, out, text, "n_words", "n_removed", "removed")


def _windows(texts: pa.Array, length: int) -> np.ndarray:
    words = scan(texts)
    return sequences(words.hashes, words.first, length)[1]


def _cut(texts: pa.Array, known: np.ndarray, length: int) -> tuple[pa.Array, np.ndarray, np.ndarray, list]:
    """Texts without covered words, words per text, words removed, and the intervals removed."""
    words = scan(texts)
    n = len(words.starts)
    starts, hashes = sequences(words.hashes, words.first, length)
    gone = covered(starts[contains(known, hashes)], length, n)
    text_of = words.texts()
    removed = np.bincount(text_of[gone], minlength=len(texts)).astype(np.int64)
    # Intervals end where a word stays or another text begins.
    step = gone.copy()
    step[1:] = gone[1:] & (~gone[:-1] | (text_of[1:] != text_of[:-1]))
    last = gone.copy()
    last[:-1] = gone[:-1] & (~gone[1:] | (text_of[1:] != text_of[:-1]))
    begin, end = np.flatnonzero(step), np.flatnonzero(last) + 1
    spans: list[list[dict]] = [[] for _ in range(len(texts))]
    for a, b in zip(begin, end, strict=True):
        t = text_of[a]
        spans[t].append({"start": int(a - words.first[t]), "end": int(b - words.first[t])})
    # Cut bytes from the interval's first word up to the next word that stays, or the text's end.
    upto = np.append(words.starts, len(words.data))[end]
    upto = np.minimum(upto, words.offsets[text_of[begin] + 1]) if len(begin) else upto
    change = np.zeros(len(words.data) + 1, np.int8)
    change[words.starts[begin]] += 1
    change[upto] -= 1
    keep = np.cumsum(change[:-1], dtype=np.int8) == 0
    ends = np.concatenate([[0], np.cumsum(keep)])[words.offsets].astype(np.int32)
    kept = pa.StringArray.from_buffers(len(texts), pa.py_buffer(ends), pa.py_buffer(words.data[keep]))
    return kept, words.counts.astype(np.int64), removed, spans
