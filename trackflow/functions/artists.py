"""Packing a track's credited artists into the stored text form, and back for display."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def pack_artist_ids(artists: Column | str = "artists") -> Column:
    """``{id1,id2}``: the ids comma-joined in credit order, in braces; ``{}`` when none."""
    ids = F.transform(F.coalesce(_c(artists), F.array()), lambda a: a["id"])
    return F.concat(F.lit("{"), F.array_join(ids, ","), F.lit("}"))


def pack_artist_names(artists: Column | str = "artists") -> Column:
    """``{name1,name2}``: commas inside a name become spaces, so the list splits back cleanly."""
    names = F.transform(F.coalesce(_c(artists), F.array()), lambda a: F.replace(a["name"], F.lit(","), F.lit(" ")))
    return F.concat(F.lit("{"), F.array_join(names, ","), F.lit("}"))


def unpack_artist_text(col: Column | str = "artists_name") -> Column:
    """Display text of the stored names: every brace removed, even inside a name."""
    return F.translate(_c(col), "{}", "")


def unpack_artist_list(col: Column | str = "artists_name") -> Column:
    """The display text split on commas: ``{}`` gives a list holding one empty name."""
    return F.split(unpack_artist_text(col), ",")


def unpack_pairs(ids: Column | str = "artists_id", names: Column | str = "artists_name") -> Column:
    """Stored ids and names zipped back into ``array<struct<id, name>>``; ``{}`` gives none."""
    def parts(c: Column) -> Column:
        inner = F.regexp_replace(F.regexp_replace(c, "^\\{", ""), "\\}$", "")
        return F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, ","))

    id_list = parts(_c(ids))
    name_list = parts(_c(names))
    return F.transform(
        id_list,
        lambda x, i: F.struct(x.alias("id"), F.try_element_at(name_list, i + 1).alias("name")),
    )
