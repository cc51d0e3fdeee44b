"""Corpus jobs over the tables of one folder, each with its production parameters.

Every job takes (spark, root), ``root`` holding the tables as ``<name>.parquet``, and reads
them whole. The operators keep their own outputs; here they are reduced to ids, counts and
digests that two runs can be compared by.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackflow.llm import (
    bytebpe,
    licenses,
    linerules,
    mixing,
    quality,
    search,
    setjoin,
    substrings,
    tokencounts,
    tokenfiles,
    topk,
    toxicity,
)
from trackflow.session import run_dir

#: One or more of these characters part two words.
GAPS = r"[\x20\x09-\x0D]+"


def _documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def removed_passages(spark: SparkSession, root: str) -> DataFrame:
    """Per document: words, words removed as repeated 35-word passages, and the digest of the rest."""
    docs = _documents(spark, root).select("doc_id", "text")
    cut = substrings.remove_repeated_passages(docs, length=35)
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), GAPS, " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))


def near_duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """Per document: distinct 3-word shingles and the smallest id reachable over pairs that share 90% of them."""
    docs = _documents(spark, root).select("doc_id", "text")
    return setjoin.near_duplicates(docs, shingle=3, percent=90).select("doc_id", "n_shingles", "component_id")


def held_out(key: str, folds: int, fold: int) -> Column:
    """Whether a row's labels are kept from learning, by the checksum of its id as text."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds == fold


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").alias("key"), "text")


def _labels(spark: SparkSession, root: str, label: str, held: Column) -> DataFrame:
    labels = spark.read.parquet(f"{root}/labels.parquet").filter(~held)
    return labels.select(F.col("doc_id").alias("key"), F.col(label).alias("label"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Per document: the chance that it is good text, learned from three of four labelled rows."""
    held = held_out("doc_id", 4, 2)
    model = quality.fit(_keyed(_documents(spark, root)), _labels(spark, root, "quality", held))
    scored = _documents(spark, root).select("doc_id", held.alias("held_out"), quality.quality(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Per document: the chance that it is toxic, learned from four of five labelled rows."""
    held = held_out("doc_id", 5, 0)
    model = toxicity.fit(_keyed(_documents(spark, root)), _labels(spark, root, "toxic", held))
    scored = _documents(spark, root).select("doc_id", held.alias("held_out"), toxicity.toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def greatest_products(spark: SparkSession, root: str) -> DataFrame:
    """Each 20th vector's 20 greatest inner products with others, on components in 64ths."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64).cast("double"))
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    vectors = spark.read.parquet(f"{root}/embeddings.parquet").filter(finite).select(F.col("vec_id").alias("id"), whole.alias("vector"))
    return topk.nearest(vectors, "id % 20 = 0", k=20).select(
        "query_id", "rank", F.col("id").alias("vec_id"), F.col("score").cast("bigint").alias("score")
    )


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its words, its source's words and target, and the words that the mix takes of it."""
    docs = _documents(spark, root).select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    return mixing.mix(docs, F.col("size")).select("doc_id", "size", "source_size", "target", "taken")


def token_files(spark: SparkSession, root: str) -> DataFrame:
    """Per document, from written token files: its place, number of ids and their checksum."""
    path = run_dir(spark, "token-files")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenfiles.write_token_files(_documents(spark, root), path, tokenizer, end_id=1)
    return tokenfiles.read_token_files(spark, path).select(
        "doc_id", "start", (F.length("tokens") / 4).cast("bigint").alias("n_tokens"), F.crc32("tokens").alias("ids_crc32")
    )


def byte_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Per document: number and digest of its byte-level BPE ids, and the digest of what they decode to."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        ranks = f.read()
    rows = bytebpe.encode_documents(_documents(spark, root).select("doc_id", "text"), ranks)
    return rows.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join("ids", " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(bytebpe.decode(F.col("ids"), ranks), 256).alias("decoded_sha256"),
    )


def judged_texts(spark: SparkSession, root: str) -> DataFrame:
    """Per document: counts for the quality rules, whether these fail, and whether it is kept in the end."""
    docs = _documents(spark, root).select("doc_id", "source", "text")
    return linerules.judge(docs).select("doc_id", *linerules.COUNTS, "base_failed", "kept")


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Per document: the licence notices found in it."""
    return licenses.find_licenses(_documents(spark, root)).select("doc_id", "licenses")


def token_counts(spark: SparkSession, root: str, cache: str | None = None) -> DataFrame:
    """Per document: bytes and byte-level BPE tokens, and whether these exceed 1,024.

    cache is the folder of counts from earlier runs; without one, the run starts its own.
    """
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = _documents(spark, root).select("doc_id", "text")
    counted = tokencounts.count_tokens(docs, tokenizer, cache or run_dir(spark, "token-counts"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 1024).alias("over_limit"))


def ranked_documents(spark: SparkSession, root: str) -> DataFrame:
    """Per benchmark item: the 10 documents that share its terms best."""
    items = spark.read.parquet(f"{root}/benchmark.parquet")
    return search.search(_documents(spark, root), items, k=10).select("item_id", "rank", F.col("id").alias("doc_id"), "score")
