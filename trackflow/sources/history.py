"""Typing archived batch lines by position into the fact schema, with a quarantine.

A batch file binds its 22 fields by position, so the header's ``text`` becomes
``text_tweet``. Empty strings are null. A line is bad when it has no id or when any
non-null field fails its type; bad lines go to the quarantine with their raw fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackflow.schemas import BATCH_FIELDS, FACT

_INT_TEXT = "^[+-]?[0-9]+\\z"
_NUMBER_TEXT = "^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?\\z"
_TIME_TEXT = "^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{1,9})?\\z"


def _typed(raw: Column, dtype: str) -> tuple[Column, Column]:
    """The typed value and whether a non-null raw value failed to type."""
    text = F.when(raw == "", None).otherwise(raw)
    if dtype in ("bigint", "int"):
        value = F.when(text.rlike(_INT_TEXT), text.try_cast(dtype))
    elif dtype == "float":
        value = F.when(text.rlike(_NUMBER_TEXT), text.try_cast("float"))
    elif dtype == "timestamp":
        # The text carries no zone; it is UTC, so the zone is stated instead of taken from the session.
        value = F.when(text.rlike(_TIME_TEXT), F.concat(text, F.lit("Z")).try_cast("timestamp"))
    else:
        return text, F.lit(False)
    return value, text.isNotNull() & value.isNull()


def type_lines(history: DataFrame) -> DataFrame:
    """Every line with its typed fields and a ``bad`` flag; raw fields kept as ``raw_*``."""
    typed_cols: list[Column] = []
    bad = F.lit(False)
    for raw_name, field in zip(BATCH_FIELDS, FACT.fields):
        value, failed = _typed(F.col(raw_name), field.dataType.simpleString())
        typed_cols.append(value.alias(field.name))
        bad = bad | failed
    return history.select(
        "batch",
        "line_no",
        *typed_cols,
        *[F.col(n).alias(f"raw_{n}") for n in BATCH_FIELDS],
        bad.alias("type_failed"),
    ).withColumn("bad", F.col("type_failed") | F.col("id_tweet").isNull()).drop("type_failed")


def read_batch_lines(history: DataFrame) -> DataFrame:
    """Good lines typed to the fact schema, with ``batch`` and ``line_no``; duplicates kept."""
    return type_lines(history).filter(~F.col("bad")).select("batch", "line_no", *[f.name for f in FACT.fields])


def quarantine_lines(history: DataFrame) -> DataFrame:
    """Bad lines with their batch, line number and raw text fields."""
    return type_lines(history).filter("bad").select(
        "batch", "line_no", *[F.col(f"raw_{n}").alias(n) for n in BATCH_FIELDS]
    )
