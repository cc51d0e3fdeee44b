"""Column expressions that turn a landed post into a search phrase.

All are built-in Spark expressions, so they stay in the JVM and run inside whole-stage
code generation (the higher-order ones are interpreted but never leave the JVM).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from trackflow.schemas import POST_URL_PREFIX

# Any code point of 128 or more; Java regex classes match whole code points.
NON_ASCII = "[^\\x00-\\x7F]"
# ASCII characters other than letters and digits.
SYMBOLS = "".join(chr(i) for i in range(128) if not chr(i).isalnum())
ISO_INSTANT = "yyyy-MM-dd'T'HH:mm:ss.SSSX"
ISO_FORM = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z\z"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_created_at(col: Column | str) -> Column:
    """ISO text such as ``2022-06-05T04:57:08.000Z`` to a UTC timestamp; any other form is null."""
    text = _c(col)
    return F.when(text.rlike(ISO_FORM), F.try_to_timestamp(text, F.lit(ISO_INSTANT)))


def post_id(col: Column | str = "id") -> Column:
    """A post id given as decimal text, as a 64-bit integer (exact above 2^53)."""
    return F.expr(f"try_cast({col} AS BIGINT)") if isinstance(col, str) else col.try_cast("bigint")


def entity_spans(entities: Column | str = "entities") -> Column:
    """Spans of all hashtags, cashtags, mentions and URLs, start then end descending.

    A missing list counts as empty and missing entities as none, so the result is never null.
    Repeated spans are kept: the cleaner cuts each one.
    """
    e = _c(entities)
    empty = F.array().cast("array<struct<start:int,end:int>>")

    def spans(kind: str) -> Column:
        return F.coalesce(
            F.transform(e.getField(kind), lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"))),
            empty,
        )

    gathered = F.concat(spans("hashtags"), spans("cashtags"), spans("mentions"), spans("urls"))
    return F.sort_array(gathered, asc=False)


def cut_spans(text: Column | str, spans: Column | str) -> Column:
    """Delete each span right to left, together with the one character after it.

    The text keeps its first ``start`` code points and resumes at zero-based ``end + 1``.
    Spans are applied one by one, so a repeated span cuts twice; a span past the end cuts
    nothing, and a span without offsets is skipped.
    """
    def step(acc: Column, s: Column) -> Column:
        cut = F.concat(F.substring(acc, F.lit(1), s["start"]), F.substring(acc, s["end"] + 2, F.lit(1 << 30)))
        return F.when(s["start"].isNull() | s["end"].isNull(), acc).otherwise(cut)

    return F.aggregate(_c(spans), _c(text), step)


def ascii_only(col: Column | str) -> Column:
    """Delete every code point of 128 or more (accents are dropped, not transliterated)."""
    return F.regexp_replace(_c(col), NON_ASCII, "")


def spaced(ascii_text: Column) -> Column:
    """ASCII text with a space for each symbol: several times as fast as a search for symbol runs."""
    return F.translate(ascii_text, SYMBOLS, " " * len(SYMBOLS))


def collapse_symbols(ascii_text: Column) -> Column:
    """Turn each run of non-alphanumerics, underscore included, into one space; no trim."""
    return F.regexp_replace(spaced(ascii_text), "  +", " ")


def clean_text(text: Column | str = "text", entities: Column | str = "entities") -> Column:
    """The post cleaner: cut entity spans, drop non-ASCII, collapse symbol runs."""
    return collapse_symbols(ascii_only(cut_spans(text, entity_spans(entities))))


def tokens(col: Column | str) -> Column:
    """Distinct lower-cased runs of ASCII letters and digits, sorted, after dropping non-ASCII.

    Used on both sides of the matcher, so a title and a phrase agree on what a word is.
    """
    words = F.split(F.lower(spaced(ascii_only(col))), " ")
    return F.sort_array(F.array_distinct(F.array_remove(words, "")))


def post_url(id_text: Column | str = "id") -> Column:
    """Permalink of a post: the fixed prefix followed by the id as given."""
    return F.concat(F.lit(POST_URL_PREFIX), _c(id_text))


def has_latin_letter(col: Column | str) -> Column:
    """True when the text holds at least one ASCII letter; digits alone do not count."""
    return _c(col).rlike("[A-Za-z]")
