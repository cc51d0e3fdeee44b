"""The documents that match each of many search texts best, ranked by shared terms (BM25 in whole numbers).

The terms of a block of items have owners, the rarest terms the first. The items' scores so
far, a sparse list of documents for each item and shard of the corpus, pass from owner to
owner. Each joins them with the postings of its terms and adds what these contribute.

Between two owners the k-th best score so far of every item is known. A document whose score
could not reach it with all terms still to come is dropped, and an item takes on no new
documents once these could not reach it either. So common terms, which most documents hold,
are mostly added to a few documents, and yet no answer is lost.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackflow.llm.words import TERMS, chunks, contains, scan
from trackflow.session import remove_run_dir, run_dir

#: Items searched at once, as their terms go to every task.
ITEMS = 1000
#: The share of all postings that the owners up to each one hold.
OWNERS = (0.05, 0.3, 1.0)
POSTINGS = "terms array<int>, docs array<int>, counts array<int>"
SCORES = "shard bigint, items array<int>, docs array<int>, scores array<bigint>"


def length_part(n: np.ndarray, documents: int, total: int) -> np.ndarray:
    """How much a document's number of terms counts, in percent: 100 for the mean length, 10 at least."""
    return 10 + 90 * n * documents // total


def _list(values: np.ndarray, kind: pa.DataType) -> pa.Array:
    """One row that holds all values."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pa.array(values, kind))


def _flat(column: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(column).to_numpy()


def _index(docs: DataFrame, path: str, terms: np.ndarray) -> None:
    """Write the postings of the given term hashes: a row, or shard, for each batch of documents.

    A shard holds its documents' ids and numbers of terms, and (term, document, count)
    ordered by term, both numbered from 0.
    """

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() << 32
        for batch in batches:
            texts, sizes, found = batch.column("text"), [], []
            for at, to in chunks(texts):
                words = scan(texts.slice(at, to - at), TERMS)
                sizes.append(words.counts)
                known = np.flatnonzero(contains(terms, words.hashes))
                term = np.searchsorted(terms, words.hashes[known])
                found.append(term << 32 | at + words.texts()[known])
            if not sizes:
                continue
            pairs, counts = np.unique(np.concatenate(found), return_counts=True)
            n = np.concatenate(sizes)
            yield pa.record_batch(
                {
                    "shard": pa.array([shard], pa.int64()),
                    "ids": pa.ListArray.from_arrays(pa.array([0, len(n)], pa.int32()), batch.column("id")),
                    "documents": pa.array([int((n > 0).sum())], pa.int64()),
                    "total": pa.array([int(n.sum())], pa.int64()),
                    "sizes": _list(n, pa.int64()),
                    "terms": _list(pairs >> 32, pa.int32()),
                    "docs": _list(pairs & 0xFFFFFFFF, pa.int32()),
                    "counts": _list(counts, pa.int32()),
                }
            )
            shard += 1

    kind = docs.schema["id"].dataType.simpleString()
    docs.mapInArrow(
        shards, f"shard bigint, ids array<{kind}>, documents bigint, total bigint, sizes array<bigint>, {POSTINGS}"
    ).write.option("compression", "zstd").parquet(path)


def _frequencies(index: DataFrame, n_terms: int, documents: int, total: int) -> tuple[np.ndarray, np.ndarray]:
    """For each term, the documents that hold it and the most that one of them gets for it, before weighing."""

    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, most = np.zeros(n_terms, np.int64), np.zeros(n_terms, np.int64)
        for batch in batches:
            for row in range(batch.num_rows):
                one = pa.Table.from_batches([batch.slice(row, 1)])
                terms = _flat(one["terms"])
                held += np.bincount(terms, minlength=n_terms)
                np.maximum.at(most, terms, _gains(one, documents, total))
        some = np.flatnonzero(held)
        yield pa.record_batch({"term": pa.array(some, pa.int32()), "held": pa.array(held[some]), "most": pa.array(most[some])})

    rows = index.select("sizes", "terms", "docs", "counts").mapInArrow(per_task, "term int, held bigint, most bigint")
    held, most = np.zeros(n_terms, np.int64), np.zeros(n_terms, np.int64)
    for r in rows.groupBy("term").agg(F.sum("held").alias("held"), F.max("most").alias("most")).collect():
        held[r["term"]], most[r["term"]] = r["held"], r["most"]
    return held, most


def _gains(shard: pa.Table, documents: int, total: int) -> np.ndarray:
    """What each posting adds to its document's score, before weighing: it rises with the count, ever more slowly."""
    length = length_part(_flat(shard["sizes"]), documents, total)
    counts = _flat(shard["counts"]).astype(np.int64)
    return 1_000_000_000 * counts // (1000 * counts + 8 * length[_flat(shard["docs"])])


def search(docs: DataFrame, items: DataFrame, k: int = 10, id_column: str = "doc_id", text: str = "text",
           item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """For each item its k best documents: ``item_id, rank, id, score`` (item_id by its column's name).

    Terms are runs of letters and digits, any character beyond ASCII included, with A-Z
    lower-cased. The score sums, over an item's distinct terms that the document holds, the
    term's weight times what its count gains, all in whole numbers: see _gains() and
    length_part(). The weight is 1000 * ln((2 * N + 2) / (2 * df + 1)), rounded down, for N
    documents with terms of which df hold the term. Only scores above 0 count. Equal scores
    are ranked by ascending id, null first.

    Null and empty texts match nothing, neither as document nor as item. Repeated documents
    are ranked each on their own. Items that agree in id and text count as one; other items
    of the same id are searched each on their own. Empty tables give an empty result.
    """
    spark = docs.sparkSession
    path = run_dir(spark, "search")
    items.select(F.col(f"`{item_id}`").alias("id"), F.col(f"`{item_text}`").cast("string").alias("text")).distinct().select(
        F.monotonically_increasing_id().alias("item"), "id", "text"
    ).write.parquet(f"{path}/items")
    asked = spark.read.parquet(f"{path}/items")
    blocks = math.ceil(asked.count() / ITEMS)
    rows = docs.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text}`").cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    spark.createDataFrame([], f"item bigint, id {kind}, score bigint").write.parquet(f"{path}/found")
    for block in range(blocks):
        mine = asked.filter(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).mapInArrow(_terms_of_items, "item bigint, terms array<bigint>")
        wanted = [(r["item"], np.array(r["terms"], np.int64).view(np.uint64)) for r in mine.collect() if r["terms"]]
        if wanted:
            _search_block(spark, rows, wanted, k, f"{path}/block-{block}").write.mode("append").parquet(f"{path}/found")
    order = Window.partitionBy("item").orderBy(F.col("score").desc(), F.col("id").asc_nulls_first())
    best = spark.read.parquet(f"{path}/found").withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    out = best.join(asked.select("item", F.col("id").alias(item_id)), "item").select(item_id, "rank", "id", "score").checkpoint()
    remove_run_dir(spark, path)
    return out


def _terms_of_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = scan(batch.column("text"), TERMS)
        terms = [np.unique(words.hashes[a:b]).view(np.int64) for a, b in zip(words.first[:-1], words.first[1:], strict=True)]
        yield pa.record_batch({"item": batch.column("item"), "terms": pa.array(terms, pa.list_(pa.int64()))})


def _search_block(spark: SparkSession, docs: DataFrame, wanted: list[tuple[int, np.ndarray]], k: int, path: str) -> DataFrame:
    """``item, id, score``: the best documents of every shard for each item, among which are its k best."""
    terms = np.unique(np.concatenate([t for _, t in wanted]))
    _index(docs, path, terms)
    index = spark.read.parquet(path)
    size = index.agg(F.sum("documents").alias("documents"), F.sum("total").alias("total")).first()
    documents, total = size["documents"] or 0, max(1, size["total"] or 0)
    held, most = _frequencies(index, len(terms), documents, total)
    weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for df in held.tolist()], np.int64)

    rarest = np.argsort(held, kind="stable")
    share = np.cumsum(held[rarest]) / max(1, held.sum())
    owner = np.empty(len(terms), np.int32)
    owner[rarest] = np.minimum(np.searchsorted(OWNERS, share), len(OWNERS) - 1)
    by_item = [np.searchsorted(terms, t) for _, t in wanted]
    # What an item's terms of each owner, and all later ones, can add at most.
    bound = np.array([[(weight[t] * most[t])[owner[t] >= s].sum() for s in range(len(OWNERS) + 1)] for t in by_item])

    least = np.ones(len(wanted), np.int64)
    scores = spark.createDataFrame([], SCORES)
    for stage in range(len(OWNERS)):
        own = [t[owner[t] == stage] for t in by_item]
        postings = index.select("shard", "sizes", *(["ids"] if stage == len(OWNERS) - 1 else []), "terms", "docs", "counts")
        postings = postings.mapInArrow(_only(owner == stage), postings.schema)
        pairs = scores.groupBy("shard").cogroup(postings.groupBy("shard"))
        add = _adder(own, bound[:, stage], bound[:, stage + 1], least, weight, documents, total, k)
        if stage == len(OWNERS) - 1:
            numbers = np.array([i for i, _ in wanted])
            kind = docs.schema["id"].dataType.simpleString()
            return pairs.applyInArrow(_then(add, _best, numbers, k), f"item bigint, id {kind}, score bigint")
        scores = pairs.applyInArrow(_then(add, _packed), SCORES).checkpoint()
        top = scores.mapInArrow(_top(k), "item int, score bigint")
        place = F.row_number().over(Window.partitionBy("item").orderBy(F.col("score").desc()))
        for r in top.withColumn("place", place).filter(F.col("place") == k).collect():
            least[r["item"]] = max(1, r["score"])


def _then(add: Callable, finish: Callable, *more) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Add the contributions to a shard's scores, then bring them into another form."""

    def run(scores: pa.Table, shard: pa.Table) -> pa.Table:
        return finish(*add(scores, shard), shard, *more)

    return run


def _only(mine: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Keeps the postings of one owner's terms."""

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                one = batch.slice(row, 1)
                keep = mine[one.column("terms").flatten().to_numpy()]
                columns = {n: one.column(n) for n in one.schema.names}
                for n in ("terms", "docs", "counts"):
                    columns[n] = _list(columns[n].flatten().to_numpy()[keep], pa.int32())
                yield pa.record_batch(columns)

    return select


def _adder(own: list[np.ndarray], upto: np.ndarray, after: np.ndarray, least: np.ndarray, weight: np.ndarray,
           documents: int, total: int, k: int) -> Callable:
    """Adds one owner's contributions to the scores of a shard: (item, document, score), ordered by item.

    upto and after bound what the terms from this owner on, and those after it, add for each
    item; least is the score that an item's k-th best document is known to reach.
    """

    def add(scores: pa.Table, shard: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        terms, docs = _flat(shard["terms"]), _flat(shard["docs"])
        gains = _gains(shard, documents, total) * weight[terms]
        items = _flat(scores["items"]) if scores.num_rows else np.zeros(0, np.int32)
        old_docs = _flat(scores["docs"]) if scores.num_rows else items
        old_scores = _flat(scores["scores"]) if scores.num_rows else np.zeros(0, np.int64)
        first = np.searchsorted(items, np.arange(len(own) + 1))
        sums = np.zeros(len(_flat(shard["sizes"])), np.int64)
        out = []
        for item, mine in enumerate(own):
            a, b = first[item], first[item + 1]
            sums[old_docs[a:b]] = old_scores[a:b]
            begin, end = np.searchsorted(terms, mine), np.searchsorted(terms, mine, "right")
            for x, y in zip(begin, end, strict=True):
                sums[docs[x:y]] += gains[x:y]
            held = np.flatnonzero(sums) if upto[item] >= least[item] else old_docs[a:b]
            found = sums[held]
            enough = least[item]
            if len(found) > k:  # the shard's own k-th best is a bound too
                enough = max(enough, np.partition(found, -k)[-k])
            keep = found + after[item] >= enough
            out.append((np.full(keep.sum(), item, np.int32), held[keep].astype(np.int32), found[keep]))
            sums[:] = 0
        return tuple(np.concatenate(x) for x in zip(*out, strict=True))

    return add


def _packed(items: np.ndarray, docs: np.ndarray, scores: np.ndarray, shard: pa.Table) -> pa.Table:
    columns = {"items": _list(items, pa.int32()), "docs": _list(docs, pa.int32()), "scores": _list(scores, pa.int64())}
    return pa.table({"shard": shard["shard"], **columns})


def _top(k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The k best scores so far of each item and shard."""

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                one = batch.slice(row, 1)
                items, scores = one.column("items").flatten().to_numpy(), one.column("scores").flatten().to_numpy()
                order = np.lexsort((-scores, items))
                keep = order[_places(items[order]) < k]
                yield pa.record_batch({"item": pa.array(items[keep], pa.int32()), "score": pa.array(scores[keep], pa.int64())})

    return best


def _places(items: np.ndarray) -> np.ndarray:
    """The place of each row among those of its item, from 0, where items are ordered."""
    return np.arange(len(items)) - np.searchsorted(items, items)


def _best(items: np.ndarray, docs: np.ndarray, scores: np.ndarray, shard: pa.Table, numbers: np.ndarray, k: int) -> pa.Table:
    """The k best documents of each item in a shard, by score, then id."""
    ids = pc.list_flatten(shard["ids"]).combine_chunks()
    rank = np.empty(len(ids), np.int64)
    rank[pc.sort_indices(ids, null_placement="at_start").to_numpy()] = np.arange(len(ids))
    order = np.lexsort((rank[docs], -scores, items))
    keep = order[_places(items[order]) < k]
    return pa.table({"item": pa.array(numbers[items[keep]], pa.int64()), "id": ids.take(pa.array(docs[keep])), "score": pa.array(scores[keep], pa.int64())})
