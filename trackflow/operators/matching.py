"""Matching search phrases to catalog tracks by shared words.

Rule. Tokens of a string are its distinct lower-cased runs of ASCII letters and digits
after deleting non-ASCII code points. A track is a candidate for a phrase when its title
has at least one token and every title token is a phrase token. Its score is the weight
of the title and artist tokens found in the phrase (one per token by default). The best
candidate has the highest score, then the higher popularity (null lowest), then the
smaller ``id_track``. A phrase without a candidate gets no row.

A long phrase holds the titles of a large part of any catalog, so candidates are not listed
but searched from the top, in a few rounds:

1. Phrases are reduced to distinct token sets (``pkey``): re-posted phrases are matched once.
2. Tracks of one title are a single row, anchored on the title's token that is rarest among
   the phrases. Its bound is the highest score that one of its tracks can have. A title with very
   many tracks has further rows, which also ask for artist words (see :func:`_split`).
3. Each round joins the phrases' tokens with the anchors of the titles with the highest
   bounds left, and checks the rest of the title against the phrase. A phrase takes part with
   titles whose bound reaches its best score so far, and leaves once no title left has one.
   Equal bounds count, as popularity decides between equal scores. So the result is exact.
4. A phrase's tokens travel to the anchors with it, and so do bit masks of them, which rule
   out most titles at little cost. So pairs are judged where they arise, and only the best
   track of a phrase in each task is shuffled. Very long phrases would be copied too often;
   their tokens are looked up by a 128-bit phrase id, for the pairs that the masks leave.
5. Frequent tokens are salted: the phrase side is spread over several salts and the few
   anchors on that token are copied to each.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackflow.functions.text import tokens
from trackflow.session import stored

# A token is hot when more than this many distinct phrases hold it.
ROWS_PER_SALT = 200_000
# A token that holds less than this share of all rows is never hot, which bounds the list of hot ones.
LEAST_SHARE = 1 / 10_000
# Tracks of one title that are scored in place; a title with more is split by artist words.
TRACKS_IN_PLACE = 64
# Pairs of a phrase and a title that the first round may try per phrase, and how this grows from round to round.
FIRST_PAIRS, MORE_PAIRS = 8, 8
# Phrases of more tokens don't carry them all to the anchors of each.
CARRIED_TOKENS = 128

PID = ["h1", "h2"]
# The title words and the artist words that a phrase must hold for some tracks to count.
NEEDED = ["ntoks", "credits"]


def phrase_key(text: Column | str) -> Column:
    """The sorted distinct tokens of a phrase joined by spaces; empty for a blank phrase."""
    return F.array_join(tokens(text), " ")


def distinct_phrases(rows: DataFrame) -> DataFrame:
    """Distinct phrase keys by their id, two 64-bit hashes of different inputs, with their tokens."""
    keys = rows.select("pkey").filter(F.col("pkey") != "").distinct()
    ids = [F.xxhash64("pkey").alias("h1"), F.xxhash64(F.concat(F.lit("\u0001"), "pkey")).alias("h2")]
    return keys.select(*ids, "pkey", F.split("pkey", " ").alias("toks"))


def _masks(toks: Column | str) -> list[Column]:
    """Two 64-bit masks in which each token sets a bit; a set that lacks one of these bits lacks a token."""

    def mask(seed: int) -> Column:
        bit = lambda t: F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod(F.xxhash64(t, F.lit(seed)), F.lit(64)).cast("int"))
        return F.aggregate(toks, F.lit(0).cast("bigint"), lambda m, t: m.bitwiseOR(bit(t)))

    return [mask(1), mask(2)]


def _catalog(tracks: DataFrame, weights: DataFrame | None) -> DataFrame:
    """Each track's title tokens, their weight ``base``, and the artist tokens its title lacks: ``extra (token, weight)``.

    No artist token is needed yet: ``credits`` is empty. The smallest ``track`` wins ties: it has
    high popularity, null last, then a small id.
    """
    artist_text = F.concat_ws(" ", F.transform(F.coalesce("artists", F.array()), lambda a: a["name"]))
    track = F.struct(F.coalesce(-F.col("popularity"), F.lit(1)).alias("neg_pop"), "id_track")
    rows = tracks.select(track.alias("track"), tokens("name").alias("ntoks"), tokens(artist_text).alias("atoks"))
    rows = rows.filter(F.size("ntoks") > 0).withColumn("atoks", F.array_except("atoks", "ntoks"))
    rows = rows.withColumn("credits", F.array().cast("array<string>"))
    if weights is None:
        one = F.transform("atoks", lambda t: F.struct(t.alias("token"), F.lit(1.0).alias("weight")))
        return rows.select("track", *NEEDED, F.size("ntoks").cast("double").alias("base"), one.alias("extra"))
    own = ["track", *NEEDED, "atoks"]
    weighed = rows.distinct().select(*own, F.explode(F.concat("ntoks", "atoks")).alias("token")).join(weights, "token", "left")
    in_title, weight = F.array_contains("ntoks", F.col("token")), F.coalesce("weight", F.lit(0.0))
    return weighed.groupBy(*own).agg(
        F.sum(F.when(in_title, weight).otherwise(0.0)).alias("base"),
        F.array_sort(F.collect_list(F.when(~in_title, F.struct("token", weight.alias("weight"))))).alias("extra"),
    ).drop("atoks")


def _distinct(rows: DataFrame) -> DataFrame:
    """Of tracks that agree in all words, only the one that wins every tie between them."""
    return rows.groupBy(*NEEDED, "base", "extra").agg(F.min("track").alias("track"))


def _titles(rows: DataFrame) -> DataFrame:
    """One row per needed words: these, ``base, bound, tracks`` and whether they are ``crowded``.

    Crowded ones have too many tracks for one row, so it has only the best one, without
    further artist words; :func:`_split` gives the rows for those.
    """
    bound = F.col("base") + F.aggregate("extra", F.lit(0.0), lambda s, x: s + x["weight"])
    scored = rows.select(*NEEDED, "base", bound.alias("bound"), F.struct("track.*", "extra").alias("track"))
    # The limit on row numbers holds before the shuffle too, so no title gathers all its tracks.
    highest = Window.partitionBy(*NEEDED).orderBy(F.col("bound").desc())
    some = scored.withColumn("place", F.row_number().over(highest)).filter(F.col("place") <= TRACKS_IN_PLACE + 1)
    titles = some.groupBy(*NEEDED).agg(
        F.max("base").alias("base"), F.max("bound").alias("bound"), F.collect_list("track").alias("tracks")
    )
    alone = rows.groupBy(*NEEDED).agg(F.min("track").alias("best"))
    crowded = F.size("tracks") > TRACKS_IN_PLACE
    best = F.array(F.struct("best.*", F.slice(F.col("tracks")[0]["extra"], 1, 0).alias("extra")))
    return titles.join(alone, NEEDED).select(
        *NEEDED, "base", F.when(crowded, F.col("base")).otherwise(F.col("bound")).alias("bound"),
        F.when(crowded, best).otherwise(F.col("tracks")).alias("tracks"), crowded.alias("crowded"),
    )


def _rarest_first(rows: DataFrame) -> DataFrame:
    """Each track's artist words, those first that the fewest tracks of its title have; tracks without any are left out."""
    words = rows.select(*NEEDED, "base", "track", F.inline("extra"))
    counts = words.groupBy("ntoks", "token").agg(F.count(F.lit(1)).alias("n"))
    extra = F.array_sort(F.collect_list(F.struct("n", "token", "weight")))
    ordered = words.join(counts, ["ntoks", "token"]).groupBy(*NEEDED, "base", "track").agg(extra.alias("extra"))
    return ordered.withColumn("extra", F.transform("extra", lambda x: F.struct(x["token"], x["weight"])))


def _split(rows: DataFrame) -> DataFrame:
    """Tracks once for each artist word that they have left, which is then needed, with the words after it.

    The words before it need not count: a phrase that holds one of them finds the track's full
    score under that word. So tracks that differ only in these become one.
    """
    each = rows.select("*", F.posexplode("extra").alias("at", "word"))
    return _distinct(each.select(
        "ntoks", F.array_append("credits", F.col("word.token")).alias("credits"), (F.col("base") + F.col("word.weight")).alias("base"),
        F.slice("extra", F.col("at") + 2, F.size("extra")).alias("extra"), "track",
    ))


def _anchored(titles: DataFrame, token_counts: DataFrame) -> DataFrame:
    """Titles with their masks and their needed token that the fewest phrases hold, as ``token`` with that number ``n``.

    A title with a token that no phrase holds can't match and is left out.
    """
    needed = F.concat(*NEEDED)
    held = titles.select(*NEEDED, F.explode(needed).alias("token")).join(token_counts, "token")
    anchors = held.groupBy(*NEEDED).agg(F.count(F.lit(1)).alias("held"), F.min(F.struct("n", "token")).alias("a"))
    return titles.join(anchors.filter(F.col("held") == F.size(needed)), NEEDED).select(
        *titles.columns, F.array(*_masks(needed)).alias("needs"), "a.token", "a.n"
    ).select("*", F.col("needs")[0].alias("needs1"), F.col("needs")[1].alias("needs2")).drop("needs")


def _all_anchored(catalog: DataFrame, token_counts: DataFrame) -> DataFrame:
    """The anchored titles of a catalog, crowded ones split until the tracks of each row are few."""
    rows = _distinct(catalog)
    anchors = newest = stored(_anchored(_titles(rows), token_counts))
    while newest.filter("crowded").head(1):
        rows = rows.join(newest.filter("crowded").select(*NEEDED), NEEDED, "left_semi")
        rows = stored(_split(_rarest_first(rows) if newest is anchors else rows))
        newest = stored(_anchored(_titles(rows), token_counts))
        anchors = anchors.unionByName(newest)
    return anchors


class _Salts:
    """Spreads tokens that very many phrases hold over several join keys."""

    def __init__(self, token_counts: DataFrame, rows_per_salt: int):
        total = token_counts.agg(F.sum("n")).first()[0] or 0
        each = max(rows_per_salt, total * LEAST_SHARE)
        # At most 1 / LEAST_SHARE rows, by arithmetic.
        self.hot = F.broadcast(token_counts.filter(F.col("n") > each).select("token", F.ceil(F.col("n") / each).cast("int").alias("salts")))

    def phrases(self, rows: DataFrame) -> DataFrame:
        salt = F.when(F.col("salts").isNull(), 0).otherwise(F.pmod("h1", F.col("salts"))).cast("int")
        return rows.join(self.hot, "token", "left").withColumn("salt", salt).drop("salts")

    def anchors(self, rows: DataFrame) -> DataFrame:
        every = F.sequence(F.lit(0), F.coalesce("salts", F.lit(1)) - 1)
        return rows.join(self.hot, "token", "left").withColumn("salt", F.explode(every)).drop("salts", "n")


def _held(phrases: DataFrame, anchors: DataFrame, salts: _Salts, longest: int) -> DataFrame:
    """Pairs of a phrase and a title that it holds, where the title's bound reaches the phrase's ``least``.

    If the phrases have ``near`` tokens, the title must hold exactly one of these in place of
    a phrase token, and otherwise none. ``longest`` is the number of tokens of the longest phrase.
    """
    words = ["toks", *["near"] * ("near" in phrases.columns)]
    size = F.size(_all_tokens(phrases))
    pairs = _possible(phrases.filter(size <= CARRIED_TOKENS) if longest > CARRIED_TOKENS else phrases, anchors, salts, words)
    if longest > CARRIED_TOKENS:
        long = phrases.filter(size > CARRIED_TOKENS)
        pairs = pairs.unionByName(_possible(long, anchors, salts, []).join(long.select(*PID, *words), PID))
    pairs = pairs.withColumn("missing", F.array_except(F.concat(*NEEDED), "toks"))
    if "near" not in words:
        return pairs.filter(F.size("missing") == 0)
    wrong = F.get("missing", 0)
    one = (F.size("missing") == 1) & F.array_contains("near", wrong) & F.array_contains("ntoks", wrong)
    return pairs.filter(one).withColumn("base", F.col("base") - 1)


def _possible(phrases: DataFrame, anchors: DataFrame, salts: _Salts, carried: list[str]) -> DataFrame:
    """Pairs of a phrase and a title anchored on one of its tokens that bound and masks don't rule out."""
    every = _all_tokens(phrases)
    has1, has2 = _masks(every)
    # As one text, tokens take a third of the room that they take as an array.
    texts = [F.array_join(c, " ").alias(c) for c in carried]
    asked = phrases.select(*PID, "least", *texts, has1.alias("has1"), has2.alias("has2"), F.explode(every).alias("token"))
    held = [F.col(f"needs{i}").bitwiseAND(F.bitwise_not(f"has{i}")) == 0 for i in (1, 2)]
    pairs = salts.phrases(asked).join(salts.anchors(anchors), ["token", "salt"])
    return pairs.filter((F.col("bound") >= F.col("least")) & held[0] & held[1]).drop(
        "token", "salt", "least", "has1", "has2", "needs1", "needs2"
    ).withColumns({c: F.split(c, " ") for c in carried})


def _all_tokens(phrases: DataFrame) -> Column:
    return F.concat("toks", "near") if "near" in phrases.columns else F.col("toks")


def _best_track(tracks: Column, base: Column, toks: Column) -> Column:
    """The best of a title's tracks for a phrase; the smallest struct is the best."""

    def score(track: Column) -> Column:
        found = F.filter(track["extra"], lambda x: F.array_contains(toks, x["token"]))
        return F.aggregate(found, base, lambda s, x: s + x["weight"])

    return F.array_min(F.transform(tracks, lambda t: F.struct((-score(t)).alias("neg_score"), t["neg_pop"], t["id_track"])))


def _rounds(anchors: DataFrame, phrases: int) -> Iterator[tuple[int, int]]:
    """Ranges of whole-number bounds, from the highest down, by the pairs that their anchors can give."""
    levels = anchors.groupBy(F.floor("bound").alias("level")).agg(F.sum("n").alias("pairs")).orderBy(F.desc("level")).collect()
    most, sum_, top = FIRST_PAIRS * phrases, 0, None
    for i, r in enumerate(levels):
        top, sum_ = r["level"] if top is None else top, sum_ + r["pairs"]
        if sum_ >= most or i == len(levels) - 1:
            yield r["level"], top
            most, sum_, top = most * MORE_PAIRS, 0, None


def match_phrases(phrases: DataFrame, tracks: DataFrame, weights: DataFrame | None = None, rows_per_salt: int = ROWS_PER_SALT) -> DataFrame:
    """Best track per distinct phrase key.

    ``phrases`` has a ``pkey`` column (see :func:`phrase_key`), duplicates allowed.
    ``weights`` (token, weight) replaces the default weight of 1 per token; tokens missing
    from it weigh 0, and none is negative. Returns ``pkey, id_track, score`` and ``tried``,
    the number of titles, or parts of crowded ones, whose tracks were scored for the phrase.
    """
    return best_tracks(stored(distinct_phrases(phrases)), tracks, weights, rows_per_salt)


def _extent(phrases: DataFrame) -> tuple[int, int]:
    """The number of phrases and the tokens of the longest one."""
    return tuple(phrases.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size(_all_tokens(phrases))), F.lit(0))).first())


def _token_counts(phrases: DataFrame) -> DataFrame:
    return stored(phrases.select(F.explode(_all_tokens(phrases)).alias("token")).groupBy("token").agg(F.count(F.lit(1)).alias("n")))


def best_tracks(every: DataFrame, tracks: DataFrame, weights: DataFrame | None = None, rows_per_salt: int = ROWS_PER_SALT) -> DataFrame:
    """As match_phrases(), for :func:`distinct_phrases` that are stored, as they are read many times.

    With a further column ``near``, tokens that a phrase does not hold but almost, exactly one
    title token must be one of these. It does not count in the score. Weights are not for that case.
    """
    token_counts = _token_counts(every)
    anchors = _all_anchored(_catalog(tracks, weights), token_counts)
    salts = _Salts(token_counts, rows_per_salt)
    none = F.lit(None).cast("struct<neg_score:double,neg_pop:int,id_track:string>")
    asked = [*PID, "toks", *["near"] * ("near" in every.columns)]
    left = every.select(*asked, none.alias("best"), F.lit(0).cast("bigint").alias("tried"))
    done = []
    number, longest = _extent(every)
    rounds = list(_rounds(anchors, number))
    for i, (low, high) in enumerate(rounds):
        mine = anchors.filter(F.floor("bound").between(low, high))
        pairs = _held(left.withColumn("least", F.coalesce(-F.col("best.neg_score"), F.lit(0.0))), mine, salts, longest)
        found = pairs.select(*PID, _best_track(F.col("tracks"), F.col("base"), F.col("toks")).alias("found"))
        found = found.groupBy(*PID).agg(F.min("found").alias("found"), F.count(F.lit(1)).alias("more"))
        left = stored(left.join(found, PID, "left").select(
            *asked,
            F.least("best", "found").alias("best"),
            (F.col("tried") + F.coalesce("more", F.lit(0))).alias("tried"),
        ))
        if i < len(rounds) - 1:
            # A later title's bound lies below the next range's upper end plus 1.
            open_ = F.col("best").isNull() | (-F.col("best.neg_score") < rounds[i + 1][1] + 1)
            done.append(left.filter(~open_))
            left = left.filter(open_)
    for more in done:
        left = left.unionByName(more)
    return left.filter("best is not null").join(every.select(*PID, "pkey"), PID).select(
        "pkey", "best.id_track", (-F.col("best.neg_score")).alias("score"), "tried"
    )


def match_keyed(rows: DataFrame, id_col: str, text_col: str, tracks: DataFrame, weights: DataFrame | None = None, **salting) -> DataFrame:
    """Best track for each row of ``rows`` by its text; rows without a candidate are dropped.

    Returns ``id_col, id_track, score``. The join back to the rows is on the phrase key;
    a phrase shared by a large share of rows is split by adaptive skew handling.
    """
    # A text without a letter or digit has no key. A filter on the key itself would compute it twice.
    keyed = rows.filter(F.col(text_col).rlike("[A-Za-z0-9]")).select(id_col, phrase_key(text_col).alias("pkey"))
    best = match_phrases(keyed, tracks, weights, **salting)
    return keyed.join(best, "pkey").select(id_col, "id_track", "score")


def match_tracks(cleaned_posts: DataFrame, tracks: DataFrame, **salting) -> DataFrame:
    """Best catalog track per cleaned post: ``id_tweet, id_track, score`` (an int count)."""
    matched = match_keyed(cleaned_posts, "id", "cleaned", tracks, **salting)
    return matched.select(
        F.col("id").alias("id_tweet"), "id_track", F.col("score").cast("int").alias("score")
    )


def candidate_counts(phrases: DataFrame, tracks: DataFrame, rows_per_salt: int = ROWS_PER_SALT) -> DataFrame:
    """Per distinct phrase key: its number of words and of catalog titles and tracks that qualify.

    This lists every candidate, which grows with phrases times titles; the matcher doesn't.
    """
    every = stored(distinct_phrases(phrases))
    token_counts = _token_counts(every)
    titles = _catalog(tracks, None).groupBy(*NEEDED).agg(F.count(F.lit(1)).alias("tracks"), F.lit(0.0).alias("bound"))
    pairs = _held(every.withColumn("least", F.lit(0.0)), _anchored(titles, token_counts), _Salts(token_counts, rows_per_salt), _extent(every)[1])
    per_phrase = pairs.groupBy(*PID).agg(F.count(F.lit(1)).alias("candidate_titles"), F.sum("tracks").alias("candidate_tracks"))
    return every.join(per_phrase, PID, "left").select(
        "pkey",
        F.size("toks").alias("words"),
        F.coalesce("candidate_titles", F.lit(0)).cast("bigint").alias("candidate_titles"),
        F.coalesce("candidate_tracks", F.lit(0)).cast("bigint").alias("candidate_tracks"),
    )
