"""How likely a post's matched track is the right one, learned from recorded track searches.

A recorded search shows which track the search service ranks first for a phrase. Where the
matcher gives the same song for that phrase (title and first artist, as one song has many
ids), the match counts as right. A logistic regression learns from these phrases how the share
of the phrase that a track explains, and the track itself, bear on that.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackflow.functions.text import tokens
from trackflow.operators.matching import match_phrases, phrase_key
from trackflow.schemas import SEARCH_BODY
from trackflow.session import stored
from trackflow.sources.responses import first_results, with_parsed

FACTS = ["words", "title_words", "title_share", "artist_share", "unexplained", "popularity"]


def match_facts(matched: DataFrame, tracks: DataFrame) -> DataFrame:
    """Matched phrases (``pkey, id_track, score``) with the facts that the model weighs, and the track's song."""
    artist_text = F.concat_ws(" ", F.transform(F.coalesce("artists", F.array()), lambda a: a["name"]))
    catalog = tracks.select(
        "id_track",
        F.struct("name", F.get("artists", F.lit(0))["name"].alias("artist")).alias("song"),
        F.coalesce(F.col("popularity") / 100, F.lit(0.0)).alias("popularity"),
        tokens("name").alias("title"),
        F.array_except(tokens(artist_text), tokens("name")).alias("credited"),
    )
    words, title = F.size(F.split("pkey", " ")), F.size("title")
    named = F.size(F.array_intersect("credited", F.split("pkey", " ")))
    return matched.join(catalog, "id_track").select(
        "pkey", "id_track", "score", "song", "popularity",
        F.log(words).alias("words"),
        F.log(title).alias("title_words"),
        (title / words).alias("title_share"),
        (named / F.greatest(F.size("credited"), F.lit(1))).alias("artist_share"),
        (1 - (title + named) / words).alias("unexplained"),
    )


def judged_phrases(facts: DataFrame, searches: DataFrame) -> DataFrame:
    """The facts of phrases that were searched, with ``right``: 1.0 if the service ranks the same song first.

    An answer without any track speaks against the match. Searches whose phrases have the same
    words count once, as right if any of them agrees.
    """
    answered = with_parsed(searches, SEARCH_BODY).filter("ok").select("q").distinct()
    hits = answered.join(first_results(searches), "q", "left").select(
        phrase_key("q").alias("pkey"), F.struct("name", F.get("artists", F.lit(0))["name"].alias("artist")).alias("hit")
    )
    agreed = facts.select("pkey", "song").join(hits, "pkey").groupBy("pkey").agg(
        F.max(F.col("song").eqNullSafe(F.col("hit")).cast("double")).alias("right")
    )
    return facts.join(agreed, "pkey")


def fit(judged: DataFrame) -> PipelineModel | None:
    """The model, or None if no phrase was judged."""
    if judged.isEmpty():
        return None
    regression = LogisticRegression(featuresCol="facts", labelCol="right", regParam=0.001)
    return Pipeline(stages=[VectorAssembler(inputCols=FACTS, outputCol="facts"), regression]).fit(judged)


def with_confidence(facts: DataFrame, model: PipelineModel | None) -> DataFrame:
    """``confidence``, from 0 to 1, beside each row of facts; null without a model."""
    if model is None:
        return facts.withColumn("confidence", F.lit(None).cast("double"))
    return model.transform(facts).select(*facts.columns, vector_to_array("probability")[1].alias("confidence"))


def match_confidence(cleaned_posts: DataFrame, tracks: DataFrame, searches: DataFrame) -> DataFrame:
    """Every matched post with its track, score and confidence, the most doubtful first."""
    keyed = cleaned_posts.select(F.col("id").alias("id_tweet"), phrase_key("cleaned").alias("pkey"))
    phrases = keyed.select("pkey").unionByName(searches.select(phrase_key("q").alias("pkey")))
    facts = stored(match_facts(match_phrases(phrases, tracks), tracks))
    scored = with_confidence(facts, fit(judged_phrases(facts, searches)))
    rows = keyed.join(scored.select("pkey", "id_track", F.col("score").cast("int").alias("score"), "confidence"), "pkey")
    return rows.drop("pkey").orderBy("confidence", "id_tweet")
