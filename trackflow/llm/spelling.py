"""Words that differ from each other by one character, and the common form of rare variants.

If one character of a word is inserted, deleted or replaced, either its first or its second
half stays as it is. So words are dealt to tasks by each of their halves, and a task holds
all words that share a half with any of its own.

There the words, each closed by a delimiter, are put in the order of their suffixes (an
FM-index): as written to search leftwards from an equal second half, and reversed to search
rightwards from an equal first half. All words with one half in common are a range of suffix
ranks. From there the other half is matched character by character, and at one place any
other character may stand or come in between. Ranges that become empty drop out, so no pair
of words is ever compared.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words that one task indexes at once.
INDEXED = 1 << 16
#: Words with a common half that are searched together; more are dealt to several tasks.
SLICE = 1 << 14
#: Halves with more words than a slice that are sent to every task; a longer list is joined by a shuffle.
BROADCAST_ROWS = 100_000


class SuffixRanks:
    """An FM-index: suffixes of delimited words by rank, extended to the left by one character at a time.

    A range (low, high) of ranks stands for all suffixes that begin with what was matched.
    """

    def __init__(self, text: np.ndarray):
        """text: character codes from 1, with a 0 after each word; no word occurs twice."""
        closing, size = text == 0, len(text)
        n, codes = int(closing.sum()), int(text.max(initial=0))
        # Delimiters are told apart by their word, so that equal suffixes have an order too.
        rank = text + n - 1
        rank[closing] = np.arange(n)
        step = 1
        while True:
            after = np.zeros(size, np.int64)
            after[:-step] = rank[step:] + 1
            key = rank * (size + codes + 1) + after
            order = np.argsort(key)
            key = key[order]
            rank[order] = np.cumsum(np.append(0, key[1:] != key[:-1])[:size])
            step *= 2
            if not size or rank[order[-1]] == size - 1:
                break
        self.words, self.size = n, size
        self.before = np.roll(text, 1)[order]  # the character to the left of each suffix
        by_character = np.argsort(self.before, kind="stable")
        self.keys = self.before[by_character] * size + by_character
        self.letters = np.unique(text[~closing])
        word = np.cumsum(closing) - closing
        self.word_at = word[order][by_character[:n]]  # of each suffix that is a whole word

    def extend(self, low: np.ndarray, high: np.ndarray, letter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ranges with one more character to the left."""
        return np.searchsorted(self.keys, letter * self.size + low), np.searchsorted(self.keys, letter * self.size + high)

    def branch(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every character that may stand to the left of each range: (range, character)."""
        wide = high - low > len(self.letters)
        narrow = np.flatnonzero(~wide)
        size = (high - low)[narrow]
        row = np.repeat(narrow, size)
        place = np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size) + low[row]
        found = np.unique(row * (self.letters.max(initial=0) + 1) + self.before[place])
        row, letter = np.divmod(found, self.letters.max(initial=0) + 1)
        row, letter = row[letter > 0], letter[letter > 0]
        many = np.flatnonzero(wide)
        return np.append(row, np.repeat(many, len(self.letters))), np.append(letter, np.tile(self.letters, len(many)))

    def near(self, words: np.ndarray, length: int, part: int) -> tuple[np.ndarray, np.ndarray]:
        """Indexed words that differ from the given ones, all of one length, by one character in their first part.

        One of the first ``part`` characters is replaced, or another one stands before, among
        or right after them; the rest is equal. Gives (given word, indexed word).
        """
        asked, low, high = np.arange(len(words)), np.zeros(len(words), np.int64), np.full(len(words), self.words)
        for at in range(length - 1, part - 1, -1):
            asked, low, high = self._matched(asked, low, high, words[asked, at])
        changed = (np.zeros(0, np.int64),) * 3
        for at in range(part - 1, -1, -1):
            inserted, letter = self._any(asked, low, high)
            replaced = tuple(x[letter != words[inserted[0], at]] for x in inserted)
            one, a, b = _together(changed, inserted)
            changed = _together(self._matched(one, a, b, words[one, at]), replaced)
            asked, low, high = self._matched(asked, low, high, words[asked, at])
        one, a, b = _together(changed, self._any(asked, low, high)[0])
        # A whole word has a delimiter before it.
        one, a, _ = self._matched(one, a, b, np.zeros(len(a), np.int64))
        return one, self.word_at[a]

    def _matched(self, asked: np.ndarray, low: np.ndarray, high: np.ndarray, letter: np.ndarray) -> tuple[np.ndarray, ...]:
        low, high = self.extend(low, high, letter)
        some = low < high
        return asked[some], low[some], high[some]

    def _any(self, asked: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[tuple[np.ndarray, ...], np.ndarray]:
        row, letter = self.branch(low, high)
        low, high = self.extend(low[row], high[row], letter)
        some = low < high
        return (asked[row][some], low[some], high[some]), letter[some]


def _together(*parts: tuple[np.ndarray, ...]) -> tuple[np.ndarray, ...]:
    return tuple(np.concatenate(x) for x in zip(*parts, strict=True))


def near_words(words: list[str], asked: np.ndarray, second_half: bool) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of the distinct words that differ by one character in the first half, or in the second one.

    For each word asked for, the others of its length or one more character are found. Gives
    two lists of places, each pair both ways. A word of odd length has its middle in the second half.
    """
    lengths = np.array([len(w) for w in words], np.int64)
    starts = np.cumsum(lengths + 1) - lengths - 1
    text = np.unique(np.frombuffer("\0".join([*words, ""]).encode("utf-32-le"), np.uint32), return_inverse=True)[1].astype(np.int64)
    if second_half:  # read each word from its last character to its first, the delimiter still after it
        place = np.arange(len(text)) - np.repeat(starts, lengths + 1)
        last = np.repeat(lengths - 1, lengths + 1)
        text = np.where(text == 0, 0, text[np.repeat(starts, lengths + 1) + np.maximum(last - place, 0)])
    index = SuffixRanks(text)
    found = [np.zeros(0, np.int64)]
    for length in np.unique(lengths[asked]).tolist():
        mine = np.flatnonzero(asked & (lengths == length))
        rows = text[starts[mine][:, None] + np.arange(length)]
        one, other = index.near(rows, length, length - length // 2 if second_half else length // 2)
        found += [mine[one] * len(words) + other, other * len(words) + mine[one]]
    return np.divmod(np.unique(np.concatenate(found)), max(1, len(words)))


def runs(text: Column, characters: str = r"a-z\u00C0-\u00FF", least: int = 1) -> Column:
    """The maximal runs of at least so many of the given characters, as a list, once A-Z are lower-cased; none for null."""
    lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    found = F.regexp_extract_all(lower, F.lit(f"[{characters}]{{{least},}}"), F.lit(0))
    return F.coalesce(found, F.array().cast("array<string>"))


def variants(words: DataFrame, least_length: int = 7, least_count: int = 2, ratio: int = 10) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for each distinct word; ``words`` has a row with ``word`` per occurrence.

    Words of fewer characters than least_length or fewer occurrences than least_count are
    left out, null too. n counts a word's occurrences and n_near the words that differ from
    it by one inserted, deleted or replaced character. form is the most frequent of these
    (of equal ones the first in code-point order) if it occurs at least ratio times as often
    as the word, form_n its count; otherwise both are null. root follows the forms to the
    last one, and is the word itself if it has none. An empty table gives an empty table.
    """
    long = words.select("word").filter(F.length("word") >= max(1, least_length))
    counted = long.groupBy("word").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= least_count).checkpoint()
    pairs = _near_pairs(counted)
    # One shuffle by word serves both steps: pairs found by both halves count once.
    best = (
        pairs.repartition("word").groupBy("word", "near").agg(F.max("n").alias("n")).groupBy("word")
        .agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("n")).alias("less"), "near")).alias("best"))
    )
    common = -F.col("best.less") >= ratio * F.col("n")
    formed = counted.join(best, "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(common, F.col("best.near")).alias("form"),
        F.when(common, -F.col("best.less")).alias("form_n"),
    ).checkpoint()
    most = formed.agg(F.max("n")).first()[0] or 1
    # Counts rise by ratio from form to form, which bounds a chain; each join doubles what is followed.
    steps = max(1, math.floor(math.log(most, ratio)))
    roots = formed.filter("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(steps))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def _near_pairs(counted: DataFrame) -> DataFrame:
    """``word, near, n``: pairs that differ by one character, both ways and maybe repeated; n is that of near."""
    # Two near words are split by the length of the shorter one, so a longer one is found by its length less 1.
    def half(size: Column, asks: bool) -> list[Column]:
        first = F.floor(size / 2).cast("int")
        return [
            F.struct(F.lit(False).alias("second"), F.lit(asks).alias("asks"), F.xxhash64(size, F.right("word", size - first)).alias("half")),
            F.struct(F.lit(True).alias("second"), F.lit(asks).alias("asks"), F.xxhash64(size, F.left("word", first), F.lit(0)).alias("half")),
        ]

    length = F.length("word")
    dealt = counted.select("word", "n", F.inline(F.array(*half(length, True), *half(length - 1, False)))).withColumn("slices", F.lit(1))
    large = dealt.groupBy("half").count().filter(F.col("count") > SLICE).select(
        "half", F.ceil(F.col("count") / SLICE).cast("int").alias("slices")
    ).checkpoint()
    n_large = large.count()
    if n_large:
        large = F.broadcast(large) if n_large <= BROADCAST_ROWS else large
        dealt = dealt.drop("slices").join(large, "half", "left").withColumn("slices", F.coalesce("slices", F.lit(1)))
    # Every two slices of a half meet in one task.
    own = F.pmod(F.xxhash64("word"), F.col("slices")).cast("int")
    dealt = dealt.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
    tasks = max(1, math.ceil(2 * counted.count() / INDEXED))
    task = F.pmod(F.xxhash64("half", F.least("own", "other"), F.greatest("own", "other")), F.lit(tasks))

    def search(table: pa.Table) -> pa.Table:
        distinct = table.group_by("word").aggregate([("n", "max"), ("asks", "max")])
        asked = distinct["asks_max"].to_numpy()
        one, other = near_words(distinct["word"].to_pylist(), asked, table["second"][0].as_py())
        words = distinct["word"].combine_chunks()
        return pa.table({"word": words.take(pa.array(one)), "near": words.take(pa.array(other)), "n": distinct["n_max"].take(pa.array(other))})

    dealt = dealt.select("word", "n", "second", "asks", task.alias("task"))
    return dealt.groupBy("second", "task").applyInArrow(search, "word string, near string, n bigint")
