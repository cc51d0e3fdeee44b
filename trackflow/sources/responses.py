"""Recorded service responses: status and body checks, and flattening of the payloads.

Bodies are parsed once with a declared schema that carries a corrupt-record column, so a
cut-off or empty body is detected in the same pass that reads a good one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackflow.schemas import CORRUPT, FEATURE_FIELDS, FEATURES_BODY, SEARCH_BODY

_JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT}


def parse_body(body: Column | str, schema) -> Column:
    """The body parsed with ``schema``; a body that is not valid JSON keeps its text in the corrupt column."""
    c = F.col(body) if isinstance(body, str) else body
    return F.from_json(c, schema, _JSON_OPTIONS)


def body_is_valid(body: Column | str) -> Column:
    """Whether the text is one JSON document, whatever it holds.

    The document is wrapped in a list, so that junk after it, a second document or an empty
    text makes the list invalid or not of one element.
    """
    c = F.col(body) if isinstance(body, str) else body
    wrapped = F.try_parse_json(F.concat(F.lit("["), c, F.lit("]")))
    return F.coalesce(F.size(F.try_variant_get(wrapped, "$", "array<variant>")) == 1, F.lit(False))


def with_parsed(responses: DataFrame, schema, out: str = "parsed") -> DataFrame:
    """Adds the parsed body and ``ok``: status 200 and a valid JSON document."""
    parsed = parse_body("body", schema)
    return responses.withColumn(out, parsed).withColumn(
        "ok", (F.col("status") == 200) & body_is_valid("body")
    )


def response_status(search: DataFrame, features: DataFrame, pages: DataFrame) -> DataFrame:
    """One row per response or page fetch, telling usable ones from rejects."""
    s = with_parsed(search, SEARCH_BODY).select(
        F.lit("search").alias("source"), "response_id", "status", "ok"
    )
    f = with_parsed(features, FEATURES_BODY).select(
        F.lit("features").alias("source"), "response_id", "status", "ok"
    )
    p = pages.select(
        F.lit("pages").alias("source"),
        F.col("page_id").alias("response_id"),
        "status",
        F.coalesce(F.col("status") == 200, F.lit(False)).alias("ok"),
    )
    return s.unionByName(f).unionByName(p)


def _track(item: Column) -> list[Column]:
    """The track columns of a returned item; missing artists are an empty list."""
    artists = F.coalesce(item["artists"], F.array().cast("array<struct<id:string,name:string>>"))
    return [
        item["id"].alias("id_track"),
        item["name"].alias("name"),
        item["popularity"].alias("popularity"),
        F.transform(artists, lambda a: F.struct(a["id"].alias("id"), a["name"].alias("name"))).alias("artists"),
    ]


def search_items(search: DataFrame) -> DataFrame:
    """One row per returned track item of a usable search, with the request's time and the 1-based rank."""
    good = with_parsed(search, SEARCH_BODY).filter("ok")
    items = good.select("response_id", "requested_at", "q", F.posexplode("parsed.tracks.items").alias("pos", "item"))
    return items.select(
        "response_id", "requested_at", "q", (F.col("pos") + 1).cast("int").alias("rank"), *_track(F.col("item"))
    )


def read_search_results(search: DataFrame) -> DataFrame:
    """One row per returned track item of a usable search, with its 1-based rank."""
    return search_items(search).drop("requested_at")


def latest_response(responses: DataFrame, key: str) -> DataFrame:
    """Per key the response of the latest request, then with the greater id."""
    latest = Window.partitionBy(key).orderBy(F.col("requested_at").desc(), F.col("response_id").desc())
    return responses.withColumn("_rn", F.row_number().over(latest)).filter("_rn = 1").drop("_rn")


def first_results(search: DataFrame) -> DataFrame:
    """``q`` and the track that the latest usable answer to it ranked first; no row if that answer has no track."""
    good = with_parsed(search, SEARCH_BODY).filter("ok").select(
        "q", "requested_at", "response_id", F.get("parsed.tracks.items", F.lit(0)).alias("item")
    )
    return latest_response(good, "q").filter("item is not null").select("q", *_track(F.col("item")))


def search_rejects(search: DataFrame) -> DataFrame:
    """Searches that cannot be used: a failed status or a body that is not valid JSON."""
    return with_parsed(search, SEARCH_BODY).filter(~F.col("ok")).select(
        "response_id", "requested_at", "q", "status", "body"
    )


def read_audio_features(features: DataFrame) -> DataFrame:
    """One row per non-null feature element of a usable response; a cut-off body gives none."""
    good = with_parsed(features, FEATURES_BODY).filter("ok")
    elements = good.select(
        "response_id", "requested_at", F.explode(F.array_compact("parsed.audio_features")).alias("e")
    )
    return elements.select(
        "response_id",
        "requested_at",
        F.col("e.id").alias("id"),
        *[F.col(f"e.{name}").cast(dtype).alias(name) for name, dtype in FEATURE_FIELDS],
    )


def feature_rejects(features: DataFrame) -> DataFrame:
    """Feature responses that cannot be used, kept with their id for a later retry."""
    return with_parsed(features, FEATURES_BODY).filter(~F.col("ok")).select(
        "response_id", "requested_at", "ids", "status", "body"
    )
