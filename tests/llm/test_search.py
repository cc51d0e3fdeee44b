"""Ranked search, near words and token counts against plain versions, on rows made up here."""

from __future__ import annotations

import collections
import math
import os
import random
import re

import pytest
from tokenizers import Tokenizer

from trackflow.llm import search, spelling, tokencounts

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def ranked(docs, items, k):
    """Every item against every document."""
    counts = {i: collections.Counter(TERM.findall((t or "").translate(LOWER))) for i, (_, t) in enumerate(docs)}
    sizes = {i: c.total() for i, c in counts.items() if c}
    n, total = len(sizes), sum(sizes.values())
    df = collections.Counter(t for c in counts.values() for t in c)
    weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * d + 1))) for t, d in df.items()}
    out = []
    for item, text in items:
        found = []
        for i, c in counts.items():
            length = 10 + 90 * sizes.get(i, 0) * n // total
            score = sum(weight[t] * (10**9 * c[t] // (1000 * c[t] + 8 * length)) for t in set(TERM.findall((text or "").translate(LOWER))) if t in c)
            found += [(-score, docs[i][0])] * (score > 0)
        out += [(item, place, d, -s) for place, (s, d) in enumerate(sorted(found)[:k], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(11)
    words = [f"T{i}" for i in range(60)] + ["é漢", "the", "The", "of"] * 8
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 40))) for _ in range(150)]
    texts += [texts[3]] * 30 + [None, "", "-- !", "the " * 20_000]
    return list(enumerate(texts)), [(i, " ".join(rng.choices(words, k=6))) for i in range(30)] + [(90, None), (91, ""), (92, "absent"), (93, texts[3])]


def test_best_documents_with_ties_and_copies(spark, corpus):
    docs, items = corpus
    got = search.search(
        spark.createDataFrame([(*r, "clash") for r in docs], "doc_id bigint, text string, score string").repartition(4),
        spark.createDataFrame(items + items[:3], "item_id bigint, text string"),
        k=5,
    )
    assert got.columns == ["item_id", "rank", "id", "score"]
    assert sorted(map(tuple, got.collect())) == ranked(docs, items, 5)


def test_items_are_searched_in_blocks(spark, corpus, monkeypatch):
    docs, items = corpus
    monkeypatch.setattr(search, "ITEMS", 10)
    got = search.search(spark.createDataFrame(docs, "doc_id bigint, text string"), spark.createDataFrame(items, "item_id bigint, text string"))
    assert sorted(map(tuple, got.collect())) == ranked(docs, items, 10)


def test_search_of_empty_tables(spark, corpus):
    docs = spark.createDataFrame(corpus[0][:5], "doc_id bigint, text string")
    items = spark.createDataFrame(corpus[1][:2], "item_id bigint, text string")
    assert search.search(docs.filter("false"), items).count() == search.search(docs, items.filter("false")).count() == 0


def near(words):
    """Words that one insertion, deletion or replacement turns into each other, by trying all."""
    out = collections.defaultdict(set)
    alphabet = {c for w in words for c in w}
    for w in words:
        for i in range(len(w) + 1):
            out[w] |= {x for c in alphabet for x in (w[:i] + c + w[i:], w[:i] + c + w[i + 1 :])} | {w[:i] + w[i + 1 :]}
        out[w] = (out[w] & set(words)) - {w}
    return out


@pytest.mark.parametrize("slice_size", [1 << 14, 20])
def test_variants_equal_a_plain_version(spark, monkeypatch, slice_size):
    monkeypatch.setattr(spelling, "SLICE", slice_size)
    rng = random.Random(12)
    words = [("".join(rng.choices("abé漢", k=rng.randint(1, 7))), rng.choice([1, 2, 3, 40, 500])) for _ in range(400)]
    words += [("z" * 3000, 3), ("z" * 2999, 30), (None, 4)]
    count = collections.Counter()
    for w, n in words:
        count[w] += n
    count = {w: n for w, n in count.items() if w and len(w) >= 3 and n >= 2}
    found, want = near(count), []
    form = {}
    for w in count:
        best = min(found[w], key=lambda x: (-count[x], x), default=None)
        if best and count[best] >= 10 * count[w]:
            form[w] = best
    for w, n in count.items():
        root = w
        while root in form:
            root = form[root]
        want.append((w, form.get(w), root, n, len(found[w]), count.get(form.get(w))))
    rows = spark.createDataFrame(words, "word string, n int").selectExpr("word", "explode(array_repeat(0, n)) AS x")
    got = spelling.variants(rows, least_length=3, least_count=2, ratio=10)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)
    assert spelling.variants(rows.filter("false")).count() == 0


def test_runs_keep_other_letters(spark):
    row = spark.createDataFrame([("Été, ÉTÉ x ab_cd", None)], "a string, b string").select(spelling.runs("a"), spelling.runs("a", least=3), spelling.runs("b")).first()
    assert tuple(row) == (["Été", "ÉtÉ", "x", "ab", "cd"], ["Été", "ÉtÉ"], [])


def test_counts_are_the_librarys_and_texts_are_encoded_once(spark, scratch):
    rng = random.Random(13)
    parts = ["a", "B", "9", " ", "  ", "'s", ".", ",", "\n", "\t", "é", "漢", "\u0085", " ", "-", "<|endoftext|>", "word", " the"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(400)]
    texts += texts[:50] + [None, "", "<|endoftext|>", "long " * 50_000]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "id int, text string, digest string")
    known = Tokenizer.from_file(TOKENIZER)
    want = [(i, "clash", len((t or "").encode()), len(known.encode(t or "", add_special_tokens=False))) for i, t in enumerate(texts)]

    def counted(rows):
        return sorted(map(tuple, tokencounts.count_tokens(rows, TOKENIZER, f"{scratch}/cache").select("id", "digest", "n_bytes", "n_tokens").collect()))

    assert counted(docs.filter("id < 200")) == want[:200]
    assert counted(docs) == counted(docs) == want
    stored = spark.read.parquet(f"{scratch}/cache")
    assert stored.count() == stored.select("digest").distinct().count() == len({t or "" for t in texts})
    assert counted(docs.filter("false")) == []


def test_other_tokenizer_files_have_their_own_counts(spark, scratch):
    from sentencepiece import SentencePieceProcessor

    path = TOKENIZER.replace("byte_bpe_50k.json", "piece_bpe_32k.model")
    docs = spark.createDataFrame([("Some words, then Other ones.",), (None,)], "text string")
    model = SentencePieceProcessor(model_file=path)
    for tokenizer, want in ((TOKENIZER, None), (path, [0, len(model.encode("Some words, then Other ones."))])):
        got = sorted(r.n_tokens for r in tokencounts.count_tokens(docs, tokenizer, f"{scratch}/cache").collect())
        assert want is None or got == want
