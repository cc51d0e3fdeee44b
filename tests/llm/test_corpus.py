"""Corpus operators against plain versions, on rows made up here: copies, nulls, empty and long texts."""

from __future__ import annotations

import base64
import collections
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from trackflow.llm import bytebpe, licenses, linerules, mixing, quality, setjoin, substrings, tokenfiles, topk, toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")


def texts(seed: int = 1) -> list[str | None]:
    """Random texts, near and exact copies, a shared passage, and odd ones."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    out: list[str | None] = [" ".join(rng.choices(words, k=rng.randint(1, 120))) for _ in range(60)]
    passage = " ".join(rng.choices(words, k=40))
    out += [f"{t}\n{passage} end" for t in out[:10]]
    for t in out[20:40]:
        changed = t.split(" ")
        changed[rng.randrange(len(changed))] = "other"
        out += [" ".join(changed), t]
    return [*out, None, "", " \n\t ", "one", "a b", "long " * 50_000, "É ß 漢字 x", "Zz zZ"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "s" if i % 3 else None, "clash") for i, t in enumerate(texts())]
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string, n_words string").repartition(3).cache()


def test_repeated_passages_go(docs):
    words = {r.doc_id: WORD.findall(r.text or "") for r in docs.collect()}
    count = collections.Counter(tuple(w[i : i + 35]) for w in words.values() for i in range(len(w) - 34))
    kept = {}
    for d, w in words.items():
        gone = {j for i in range(len(w) - 34) if count[tuple(w[i : i + 35])] > 1 for j in range(i, i + 35)}
        kept[d] = [x for i, x in enumerate(w) if i not in gone]
    got = substrings.remove_repeated_passages(docs).collect()
    assert {r.doc_id: WORD.findall(r.text or "") for r in got} == kept
    assert all(r.n_words - r.n_removed == len(kept[r.doc_id]) and r.n_removed == sum(s.end - s.start for s in r.removed) for r in got)


@pytest.mark.parametrize("shingle,percent", [(3, 90), (5, 80)])
def test_near_duplicates_lose_no_link(docs, shingle, percent):
    sets = {}
    for r in docs.collect():
        w = WORD.findall((r.text or "").replace("Z", "z"))
        sets[r.doc_id] = {tuple(w[i : i + shingle]) for i in range(len(w) - shingle + 1)} or ({tuple(w)} if w else set())
    smallest = {d: d for d in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= percent * len(x | y):
                    smallest[a] = min(smallest[a], smallest[b])
    got = setjoin.near_duplicates(docs, shingle, percent).collect()
    assert {r.doc_id: r.component_id for r in got} == smallest
    assert sorted(r.doc_id for r in got if r.kept) == sorted(set(smallest.values()))
    left = setjoin.distinct_documents(docs, shingle, percent)
    assert left.columns == docs.columns
    assert sorted(left.collect()) == sorted(r for r in docs.collect() if r.doc_id == smallest[r.doc_id])


def test_greatest_products_with_ties_and_odd_vectors(spark):
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in rng.integers(-3, 4, 6)]) for i in range(400)]
    odd = [(400, None), (401, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (402, [float("nan")] * 6)]
    got = topk.nearest(spark.createDataFrame(rows + odd, "id bigint, vector array<double>"), "id % 20 = 0", k=5).collect()
    vectors = dict(rows)
    want = []
    for q in range(0, 400, 20):
        scores = sorted((-float(np.dot(vectors[q], v)), i) for i, v in rows if i != q)[:5]
        want += [(q, k, i, -s) for k, (s, i) in enumerate(scores, 1)]
    assert sorted(map(tuple, got)) == sorted(want)


def test_shared_scores_prune_without_loss():
    rng = np.random.default_rng(4)
    vectors, ids = rng.normal(size=(1000, 8)), np.arange(1000)
    none = np.full(50, -np.inf)
    first, _ = topk.search(vectors, ids, ids, vectors[:50], ids[:50], none, 10, leaves=1)
    full = topk.search(vectors, ids, ids, vectors[:50], ids[:50], none, 10)
    again = topk.search(vectors, ids, ids, vectors[:50], ids[:50], first[:, -1], 10)
    assert (full[1] == again[1]).all()


def test_mix_meets_targets_with_whole_copies(spark):
    rng = random.Random(5)
    rows = [(i, rng.choice(["a", "b", None]), rng.randint(0, 50)) for i in range(3000)]
    df = spark.createDataFrame(rows, "doc_id bigint, source string, size bigint")
    got = mixing.mix(df, F.col("size")).collect()
    assert sorted(got) == sorted(mixing.mix(df, F.col("size")).collect())
    for source in ("a", "b", None):
        own = [r for r in got if r.source == source]
        assert all(r.taken == r.copies * r.size and r.copies <= 2 for r in own)
        assert abs(sum(r.taken for r in own) - own[0].target) < 0.01 * own[0].target
    assert sum({r.source: r.target for r in got}.values()) == pytest.approx(1.5 * sum(r[2] for r in rows))


@pytest.mark.parametrize("sizes", [[4] * 8, [1, 2, 4, 8, 16, 32, 64, 0] * 5, [7] * 3000 + [3, 5, 9, 11] * 50])
def test_mix_of_a_single_source_and_of_repeated_rows(spark, sizes):
    # With 3,000 equal rows, a third of the table or more repeats one id and size.
    rows = [(None if s == 7 else i, "a", s) for i, s in enumerate(sizes)]
    got = mixing.mix(spark.createDataFrame(rows, "doc_id bigint, source string, size bigint"), F.col("size")).collect()
    assert len(got) == len(sizes) and {r.target for r in got} == {1.5 * sum(sizes)}
    assert all(r.copies in ((1, 2) if r.size else (0,)) for r in got)
    assert abs(sum(r.taken for r in got) - 1.5 * sum(sizes)) <= max(sizes)


def test_mix_targets_equal_a_plain_version(spark):
    sizes = {"b": 500, "a": 10, None: 80, "é": 2000, "z": 0, "c": 300}
    names = [*sorted(s for s in sizes if s is not None), None]
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    want, left, open_ = {}, 1.5 * sum(sizes.values()), set(names)
    while True:  # those above twice their size stop there, and the others share what is left
        share = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        over = {s for s in open_ if share[s] > 2 * sizes[s]}
        if not over:
            break
        want |= {s: 2 * sizes[s] for s in over}
        left, open_ = left - sum(2 * sizes[s] for s in over), open_ - over
    table = spark.createDataFrame(list(sizes.items()), "source string, source_size bigint")
    assert {r.source: r.target for r in mixing.source_targets(table).collect()} == pytest.approx(want | share)


def test_line_rules_remove_what_a_host_repeats(spark):
    own = [" ".join(f"x{i}y{j}" for j in range(30)) for i in range(60)]
    rows = [(i, "h", t + "\nHome  About us" * (i % 2)) for i, t in enumerate(own)] + [(99, "h", None), (98, None, "a b c d e " * 9)]
    got = {r.doc_id: r for r in linerules.judge(spark.createDataFrame(rows, "doc_id bigint, source string, text string")).collect()}
    assert all(got[i].kept and got[i].removed_lines == [1] * (i % 2) for i in range(60))
    assert got[99].base_failed and got[98].n_repeat_words == 45 and not got[98].kept


def test_line_limit_suits_large_and_small_hosts(spark):
    own = [" ".join(f"x{i}y{j}" for j in range(30)) for i in range(400)]
    rows = [(i, "large", t + "\nAll rights reserved" * (i < 21) + "\nSee you soon" * (21 <= i < 41)) for i, t in enumerate(own)]
    rows += [(1000 + i, "small", own[i] + "\nAll rights reserved" * (i < 5) + "\nSee you soon" * (i >= 5)) for i in range(8)]
    rows += [(2000 + i, "pair", own[0]) for i in range(2)]
    got = linerules.judge(spark.createDataFrame(rows, "doc_id bigint, source string, text string")).collect()
    assert {r.doc_id for r in got if r.removed_lines} == {*range(21), *range(1000, 1005)}


def test_license_notices(spark):
    mit = next(t for n, t in licenses.TEMPLATES if n == "MIT" and len(t) > 100)
    rows = [(0, "Some text.\nReleased under the MIT license\nmore"), (1, "x\n\n" + mit.upper()), (2, "a licence to fish"), (3, None)]
    got = licenses.find_licenses(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r.doc_id: {x.license for x in r.licenses} for r in got} == {0: {"MIT"}, 1: {"MIT"}, 2: set(), 3: set()}


def test_short_license_wordings(spark):
    wanted = {
        "This project is licensed under the GNU General Public License, version 3.": {"GPL-3.0"},
        "The code is released under the Apache License 2.0.": {"Apache-2.0"},
        "Licensed under the terms of the BSD 3-Clause license.": {"BSD-3-Clause"},
        "// SPDX-License-Identifier: MIT\nint main;": {"MIT"},
        "MIT License\n\nSome words": {"MIT"},
        "a licence to fish, a public license of version 7": set(),
    }
    got = licenses.find_licenses(spark.createDataFrame([(t,) for t in wanted], "text string").withColumn("t", F.col("text"))).collect()
    assert {r.t: {x.license for x in r.licenses} for r in got} == wanted


def test_license_scan_equals_plain_dice(spark):
    """Notices that lack some words, against every template in turn."""
    def pairs(text):
        words = re.sub(r"[^a-z0-9]+", " ", text.lower()).split()
        return set(zip(words, words[1:])), words

    rng, rows = random.Random(5), []
    for _, notice in licenses.TEMPLATES:
        words = notice.split()
        rows += [" ".join(w for w in words if rng.random() > lost) for lost in (0.0, 0.02, 0.05)]
    rows = [r for r in rows if r]
    got = licenses.find_licenses(spark.createDataFrame(list(enumerate(rows)), "i int, text string")).collect()
    assert len(got) == len(rows)
    for r in got:
        own, words = pairs(rows[r.i])
        dice = []
        for name, notice in licenses.TEMPLATES:
            theirs, all_words = pairs(notice)
            number = next((w for w in all_words if any(c.isdigit() for c in w)), None)
            if number is None or number in words:
                dice.append((-2 * len(own & theirs) / max(1, len(own) + len(theirs)), name))
        best, name = min(dice, default=(0, ""))
        whole = [(x.license, x.dice) for x in r.licenses if x.words == len(words)]
        assert ((name, round(-best, 6)) in whole) == (best <= -0.9), rows[r.i]


def test_license_notices_inside_other_text(spark):
    long = {n: t for n, t in licenses.TEMPLATES if len(t) > 100}
    around = "Words of another kind stand here and go on for a while.\n"
    half = long["MIT"].index("The above")
    header = "\n".join("# " + line.strip() for line in long["Apache-2.0"].split("\n"))
    rows = [
        (0, around + long["MIT"][:half] + "\n\n" + long["MIT"][half:] + "\n\n" + around, "MIT"),
        (1, header + "\nimport os\nprint(os.name)\n" + around * 5, "Apache-2.0"),
        (2, "All of this documentation is released under the MIT License, and so are the pictures that come with it.", "MIT"),
        (3, around * 3, None),
    ]
    got = licenses.find_licenses(spark.createDataFrame(rows, "doc_id bigint, text string, want string")).collect()
    assert all({x.license for x in r.licenses} == ({r.want} if r.want else set()) for r in got)


def test_every_notice_gets_its_own_name(spark):
    rows = [(f"Some words before it. {notice} Other words follow.", name) for name, notice in licenses.TEMPLATES]
    got = licenses.find_licenses(spark.createDataFrame(rows, "text string, want string")).collect()
    assert {"BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "LGPL-2.1", "AGPL-3.0", "Unlicense"} <= {r.want for r in got}
    assert [(r.want, {x.license for x in r.licenses}) for r in got if {x.license for x in r.licenses} != {r.want}] == []


def test_pairs_of_terms_count():
    # Made-up words: a text is toxic only if both stand in it.
    rng = random.Random(6)
    rows = [[*(f"n{rng.randrange(50)}" for _ in range(8)), *(w for w in ("insult", "group") if rng.random() < 0.6)] for _ in range(3000)]
    labels = [int("insult" in r and "group" in r) for r in rows]
    column = pa.array([" ".join(r) for r in rows])
    model = toxicity.train(column.slice(0, 2500), pa.array(labels[:2500]))
    assert ((model.score(column.slice(2500)) >= 0.5) == np.array(labels[2500:])).mean() > 0.98


def test_terms_neutral_alone_count_beside_others():
    # Made-up words: any of 40 names is toxic beside an insult only, and no more often in toxic texts than in others.
    rng = random.Random(8)
    rows, labels = [], []
    for _ in range(12_000):
        name = rng.random() < 0.6
        insult, threat = rng.random() < (0.15 if name else 0.3), not name and rng.random() < 0.15
        words = [f"n{rng.randrange(500)}" for _ in range(12)]
        rows.append(words + [f"g{rng.randrange(40):02}folk"] * name + [rng.choice(["scum", "filth"])] * insult + ["threat"] * threat)
        labels.append((name and insult) + 2 * threat)
    column, kind = pa.array([" ".join(r) for r in rows]), np.array(labels)
    model = toxicity.train(column.slice(0, 10_000), pa.array((kind[:10_000] > 0).astype(int)))
    toxic, kind = model.score(column.slice(10_000)) >= 0.5, kind[10_000:]
    assert toxic[kind == 1].mean() > 0.9 and toxic[kind == 0].mean() < 0.02


@pytest.mark.parametrize("scorer,fit", [("quality", quality.fit), ("toxicity", toxicity.fit)])
def test_labels_are_learned_and_held_out_texts_told_apart(spark, scorer, fit):
    # Made-up texts: two kinds of words; some labels have no text, some texts no label, one key repeats.
    rng = random.Random(9)
    kinds = [[f"{c}{i}ing" for i in range(80)] for c in "xy"]
    rows = [(i, " ".join(rng.choices(kinds[i % 2], k=30))) for i in range(1500)]
    docs = spark.createDataFrame(rows + rows[:1] * 50 + [(None, "x1ing"), (5000, None)], "key bigint, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(1000)] + [(i, 1) for i in range(9000, 9900)] + [(None, 1), (3, None)], "key bigint, label int")
    score = getattr(globals()[scorer], scorer)
    got = docs.select("key", score(F.col("text"), fit(docs, labels, max_rows=900)).alias("score")).collect()
    assert all(0 <= r.score <= 1 for r in got) and len(got) == 1552
    held = [r for r in got if r.key is not None and 1000 <= r.key < 1500]
    assert np.mean([(r.score >= 0.5) == r.key % 2 for r in held]) > 0.97
    none = docs.select(score(F.col("text"), fit(docs, labels.filter("false"))).alias("score")).distinct().collect()
    assert len(none) == 1 and none[0].score == pytest.approx({"quality": 0.5, "toxicity": 0}[scorer])


def test_blocks_round_trip():
    for ids in ([], [5], [0, 2**32 - 1] * 400, [7] * 1000, list(range(3000))):
        packed = tokenfiles.pack(np.array(ids, np.uint32))
        assert tokenfiles.unpack(packed).tolist() == ids
        for block in range(-(-len(ids) // tokenfiles.BLOCK)):
            assert tokenfiles.unpack(packed, block).tolist() == ids[block * 512 : block * 512 + 512]


def test_token_files_hold_what_the_tokenizer_gives(spark, docs, scratch):
    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    tokenfiles.write_token_files(docs, f"{scratch}/ids", path, end_id=1)
    got = {r.doc_id: (r.start, np.frombuffer(r.tokens, "<u4").tolist()) for r in tokenfiles.read_token_files(spark, f"{scratch}/ids").collect()}
    at, tokenizer = 0, Tokenizer.from_file(path)
    for r in sorted(docs.collect()):
        ids = [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1]
        assert got[r.doc_id] == (at, ids)
        at += len(ids)


def test_token_files_know_special_strings(spark, scratch):
    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    # Made up for the test: texts that spell the tokenizer's own special strings.
    texts = ["plain words", "one<|endoftext|>two", None, "<|startoftext|>", "", "A <|ENDOFTEXT|> b", "x <|endoftext|><|endoftext|> it's"]
    tokenfiles.write_token_files(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1), f"{scratch}/ids", path, end_id=1)
    got = {r.doc_id: np.frombuffer(r.tokens, "<u4").tolist() for r in tokenfiles.read_token_files(spark, f"{scratch}/ids").collect()}
    tokenizer = Tokenizer.from_file(path)
    assert got == {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(texts)}


def test_byte_bpe_equals_tiktoken_and_decodes(spark, docs):
    with open(os.path.join(TOKENIZERS, "byte_bpe_50k.tiktoken"), "rb") as f:
        ranks = f.read()
    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    known = tiktoken.Encoding("own", pat_str=bytebpe.SPLIT, mergeable_ranks=table, special_tokens={})
    rows = bytebpe.encode_documents(docs, ranks).select("doc_id", "ids", bytebpe.decode(F.col("ids"), ranks).alias("back"))
    source = {r.doc_id: r.text or "" for r in docs.collect()}
    for r in rows.collect():
        assert r.ids == known.encode_ordinary(source[r.doc_id]) and bytes(r.back).decode() == source[r.doc_id]
    prefixes = bytebpe.Prefixes(bytebpe.vocabulary(ranks), b"unbelievably")
    prefixes.cut(5)
    prefixes.append(b"ievers")
    assert prefixes.ids() == known._encode_single_piece("unbelievers")


def test_empty_tables(docs):
    none = docs.filter("false")
    for out in (substrings.remove_repeated_passages(none), setjoin.near_duplicates(none), setjoin.distinct_documents(none), mixing.mix(none, F.length("text")),
                linerules.judge(none), licenses.find_licenses(none),
                topk.nearest(none.select(F.col("doc_id").alias("id"), F.array(F.lit(1.0)).alias("vector")), "true")):
        assert out.count() == 0


def test_token_files_of_an_empty_table(spark, docs, scratch):
    tokenfiles.write_token_files(docs.filter("false"), f"{scratch}/none", os.path.join(TOKENIZERS, "word_bpe_49k.json"), end_id=1)
    assert tokenfiles.read_token_files(spark, f"{scratch}/none").count() == 0
