"""Groups of documents that share nearly all their shingles, found without loss.

A document's set holds its distinct runs of ``shingle`` words. Two sets link when their
Jaccard similarity reaches ``percent``; groups are the connected components of the links.

1. *Set aside what cannot link.* A linked set shares most of its shingles, so among a fixed
   sample of all shingles (by hash) it has few that no other document holds.
2. *Partition similar documents into groups.* A set is cut into as many parts, by ranges
   of shingle hashes, as two linked sets can differ in shingles, and some more. At least one
   part of any linked pair is then equal and not empty, so only documents that share a
   part's hash with another can link. Documents connected by equal parts form a cluster,
   and a large cluster is dealt to many tasks.
3. *Token-group matrix.* Within a task, sets lie in groups of similar ones, each with the
   union of its members' shingles. The overlap of a set with a union bounds its overlap
   with every member, and only groups whose bound reaches the threshold are opened.
4. *Links.* Members of an opened group are compared exactly. A pair that is connected
   already needs no second look, so no task writes more links than it has sets.
"""

from __future__ import annotations

import functools
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackflow.llm.repeats import gathered, ranges_for, repeated, stage, unstaged
from trackflow.llm.words import FOLDED_WORDS, chunks, contains, mix, scan, sequences
from trackflow.operators.graph import connected_components
from trackflow.session import remove_run_dir, run_dir

#: Shingles of one cluster that a task compares; larger clusters are cut into slices.
SLICE_SHINGLES = 1 << 19
GROUP_SETS = 64
#: Rows to drop whose numbers are sent to every task; a longer list is joined by a shuffle.
BROADCAST_ROWS = 1_000_000


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without their text, with ``n_shingles``, ``component_id`` and ``kept``.

    Words are runs of characters other than space and ASCII white space, A-Z lower-cased.
    A text with fewer words than ``shingle`` has one shingle, its whole word sequence.
    component_id is the smallest id that links reach, the document's own included; kept
    marks one row of each component, that with the smallest id (the first such row as read).
    An input column with the name of an added one is replaced.

    Null, empty and blank texts have no shingles and link with nothing. Repeated rows are
    copies of each other. A null id is never a component's id unless it has no other. An
    empty table gives an empty table. percent must be 70 or more.
    """
    rows = _classified(stage(docs, text), shingle, percent, _id(docs, id_column, text), run_dir(docs.sparkSession, "shingle-sets"))
    return unstaged(docs.drop(text), rows, text, "n_shingles", "component_id", "kept")


def distinct_documents(docs: DataFrame, shingle: int = 5, percent: int = 80, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Whole documents, one of each group of near duplicates: the rows that near_duplicates() marks as kept."""
    spark = docs.sparkSession
    staged = stage(docs, text)
    path = run_dir(spark, "shingle-sets")
    # Only the numbers of the other rows are carried on, and no text is moved again for few of them.
    gone = _classified(staged, shingle, percent, _id(docs, id_column, text), path).filter("not kept").select("row").checkpoint()
    remove_run_dir(spark, path)
    if gone.count() <= BROADCAST_ROWS:
        gone = F.broadcast(gone)
    return unstaged(docs, staged.join(gone, "row", "left_anti"), text)


def _classified(staged: DataFrame, shingle: int, percent: int, id_: str, path: str) -> DataFrame:
    """``row, other, n_shingles, component_id, kept`` for each staged row; the result is read from path."""
    if not 70 <= percent <= 100:
        raise ValueError("percent must be between 70 and 100")
    spark = staged.sparkSession
    size = staged.agg(F.sum(F.length("text"))).first()[0] or 0
    marks = repeated(
        staged,
        lambda texts: np.concatenate([np.zeros(0, np.uint64), *(_sample(s, percent) for s in shingle_sets(texts, shingle))]),
        ranges_for(size // 6 * 2 * (100 - percent) // 100),
    )

    def sets(rows: pa.Table, parts: pa.Table) -> pa.Table:
        known = gathered(parts)
        rows = rows.combine_chunks()
        column = rows.column("text").combine_chunks()
        numbers = rows.column("row").to_numpy()
        keys, counts, shared, packed, sent = [], [], [], [], set()
        for at, to in chunks(column):
            for i, s in enumerate(shingle_sets(column.slice(at, to - at), shingle), at):
                key = _fingerprint(s) if len(s) else b"\0" * 8 + int(numbers[i]).to_bytes(8, "big")
                sampled = _sample(s, percent)
                alone = len(sampled) - int(contains(known, sampled).sum())
                may_link = len(s) and key not in sent and alone <= len(s) * (100 - percent) // 100
                found = _signatures(s, percent) if may_link else s[:0]
                sent.add(key)
                keys.append(key)
                counts.append(len(s))
                shared.append(found.view(np.int64) if len(found) else None)
                packed.append(s.tobytes() if len(found) else None)
        return pa.table({
            "row": rows.column("row"),
            "other": rows.column("other"),
            "key": pa.array(keys, pa.binary()),
            "n_shingles": pa.array(counts, pa.int64()),
            "parts": pa.array(shared, pa.list_(pa.int64())),
            "shingles": pa.array(packed, pa.binary()),
        })

    other = staged.schema["other"].dataType.simpleString()
    (
        staged.select("block", "row", "text", "other")
        .groupBy("block")
        .cogroup(marks.groupBy("block"))
        .applyInArrow(
            sets,
            f"row bigint, other {other}, key binary, n_shingles bigint, parts array<bigint>, shingles binary",
        )
        .write.option("compression", "zstd")
        .parquet(path)
    )
    every = spark.read.parquet(path)
    links = _links(every.filter("shingles is not null").select("key", "n_shingles", "parts", "shingles"), percent)
    joined = connected_components(links.select(F.explode(F.array("u", "v")).alias("node")), links)
    with_class = every.drop("parts", "shingles").join(
        joined.withColumnRenamed("node", "key"), "key", "left"
    ).withColumn("class", F.coalesce("component", "key"))
    order = F.struct(F.col(id_).isNull(), F.col(id_).alias("id"), F.col("row"))
    # Stored, so that Spark may split the rows of a class that very many share.
    first = with_class.groupBy("class").agg(F.min(order).alias("first")).checkpoint()
    return with_class.join(first, "class").select(
        "row",
        "other",
        "n_shingles",
        F.col("first.id").alias("component_id"),
        (F.col("first.row") == F.col("row")).alias("kept"),
    )


def _id(docs: DataFrame, id_column: str, text: str) -> str:
    return f"other.c{[c for c in docs.columns if c != text].index(id_column)}"


def shingle_sets(texts: pa.Array, length: int) -> list[np.ndarray]:
    """The ordered distinct shingle hashes of each text."""
    words = scan(texts, FOLDED_WORDS)
    starts, hashes = sequences(words.hashes, words.first, length)
    first = np.searchsorted(starts, words.first)
    out = []
    for i, n in enumerate(words.counts):
        if n >= length:
            s = np.sort(hashes[first[i] : first[i + 1]])
            out.append(s[np.append(True, s[1:] != s[:-1])])
        elif n:
            own = words.hashes[words.first[i] : words.first[i + 1]]
            out.append(sequences(own, np.array([0, n]), int(n))[1])
        else:
            out.append(hashes[:0])
    return out


def _sample(s: np.ndarray, percent: int) -> np.ndarray:
    """The shingles whose hashes lie in a fixed share of all: twice what a linked set may have alone."""
    return s[: np.searchsorted(s, np.uint64((2 * (100 - percent) << 64) // 100))] if percent < 100 else s[:1]


def _fingerprint(s: np.ndarray) -> bytes:
    """128 bits that equal sets share."""
    with np.errstate(over="ignore"):
        return np.array([mix(s).sum(), mix(s ^ np.uint64(0x5851F42D4C957F2D)).sum()], ">u8").tobytes()


@functools.cache
def _families(percent: int, upto: int) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Size classes up to a size: the first size of each, and its parts and allowed empty parts.

    Linked sets lie in one class or in neighbouring ones, and are compared by the parts of
    the larger one's class.
    """
    first, parts = [1], []
    while True:
        low, high = first[-1], first[-1] * 100 // percent
        differ = 2 * high * (100 - percent) // (100 + percent)
        smallest = first[-2] if len(first) > 1 else low
        spare = 0
        for _ in range(20):
            empty = (differ + 1 + spare) * math.exp(-smallest / (differ + 1 + spare))
            spare = math.floor(empty + 2 * math.sqrt(empty)) if empty > 0.3 else 0
        parts.append((differ + 1 + spare if differ else 0, spare))
        if len(first) > 1 and first[-2] > upto:
            return np.array(first), parts
        first.append(high + 1)


def _signatures(s: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of the parts of a set, for its own size class and the next larger one.

    A pair that differs in fewer places than there are parts has an equal part, which could
    be empty. A set with more empty parts than allowed is therefore cut again by another
    order of its shingles, until one has few enough; the pair's first such order finds it.
    """
    n = len(s)
    if not n:
        return s
    first, parts = _families(percent, 1 << (n - 1).bit_length())
    own = int(np.searchsorted(first, n, "right")) - 1
    out = []
    for family in (own, own + 1):
        m, spare = parts[family]
        turn, hashes = 0, s
        while m:
            part = ((hashes >> np.uint64(32)) * np.uint64(m)) >> np.uint64(32)
            new = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
            label = part[new] + np.uint64((family << 40) + (turn << 32))
            out.append(mix(np.add.reduceat(hashes, new) ^ mix(label)))
            if m - len(new) <= spare:
                break
            turn += 1
            hashes = np.sort(mix(s + np.uint64(turn)))
    return np.concatenate(out) if out else s[:0]


def _links(candidates: DataFrame, percent: int) -> DataFrame:
    """``u, v``: links that connect the same sets as all links do."""
    reps = candidates.groupBy("key").agg(
        F.first("n_shingles").alias("n"), F.first("parts").alias("parts"), F.first("shingles").alias("shingles")
    )
    spark = candidates.sparkSession
    path = run_dir(spark, "distinct-sets")
    reps.write.option("compression", "zstd").parquet(path)
    reps = spark.read.parquet(path)
    shared = reps.select("key", F.explode("parts").alias("part"))
    hubs = shared.groupBy("part").agg(F.min("key").alias("hub"), F.max("key").alias("last")).filter("hub != last")
    edges = shared.join(hubs, "part").filter("key != hub").select(F.col("key").alias("u"), F.col("hub").alias("v")).distinct().checkpoint()
    clusters = connected_components(edges.select(F.explode(F.array("u", "v")).alias("node")), edges)
    members = reps.select("key", "n", "shingles").join(clusters.withColumnRenamed("node", "key"), "key")
    slices = members.groupBy("component").agg(F.ceil(F.sum("n") / SLICE_SHINGLES).cast("int").alias("slices"))
    dealt = (
        members.join(slices, "component")
        .withColumn("slice", F.pmod(F.xxhash64("key"), F.col("slices")).cast("int"))
        .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
        .select("component", F.least("slice", "with").alias("a"), F.greatest("slice", "with").alias("b"), "slice", "key", "shingles")
    )

    def compare(table: pa.Table) -> pa.Table:
        keys = table.column("key").to_pylist()
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in table.column("shingles")]
        a, b = table.column("a")[0].as_py(), table.column("b")[0].as_py()
        side = table.column("slice").to_numpy() if a != b else None
        pairs = connect(sets, percent, side)
        return pa.table({k: pa.array([keys[p[i]] for p in pairs], pa.binary()) for i, k in enumerate("uv")})

    links = dealt.groupBy("component", "a", "b").applyInArrow(compare, "u binary, v binary").checkpoint()
    remove_run_dir(spark, path)
    return links


def connect(sets: list[np.ndarray], percent: int, side: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Linked pairs that connect all sets that links connect; with ``side``, only pairs across its two sides."""
    order = sorted(range(len(sets)), key=lambda i: (0 if side is None else side[i], sets[i][0]))
    sizes = np.array([len(sets[i]) for i in order])
    tokens = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)[1].astype(np.int32)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    n_groups = -(-len(order) // GROUP_SETS)
    # The matrix by token: token t is in the groups holders[holds[t] : holds[t + 1]].
    cells = np.unique(tokens.astype(np.int64) * n_groups + np.repeat(np.arange(len(order)) // GROUP_SETS, sizes))
    holders = (cells % n_groups).astype(np.int32)
    holds = np.concatenate([[0], np.cumsum(np.bincount(cells // n_groups))])
    # Of two sides, each set of the first one is compared with those of the second.
    split = 0 if side is None else int((side == side.min()).sum())
    label = np.arange(len(order))
    asked = np.zeros(len(holds), bool)
    pairs = []
    for q in range(split or len(order)):
        mine = tokens[starts[q] : starts[q + 1]]
        counts = holds[mine + 1] - holds[mine]
        ends = np.cumsum(counts)
        overlap = np.bincount(holders[np.repeat(holds[mine + 1] - ends, counts) + np.arange(ends[-1])], minlength=n_groups)
        first = max(q + 1, split)
        open_ = np.flatnonzero(100 * overlap[first // GROUP_SETS :] >= percent * sizes[q]) + first // GROUP_SETS
        asked[mine] = True
        for group in open_.tolist():
            g, h = max(first, group * GROUP_SETS), min((group + 1) * GROUP_SETS, len(order))
            if (label[g:h] == label[q]).all():
                continue
            both = np.add.reduceat(asked[tokens[starts[g] : starts[h]]], starts[g:h] - starts[g], dtype=np.int64)
            for k in np.flatnonzero(100 * both >= percent * (sizes[q] + sizes[g:h] - both)) + g:
                if label[k] != label[q]:
                    label[label == label[k]] = label[q]
                    pairs.append((order[q], order[k]))
        asked[mine] = False
    return pairs
