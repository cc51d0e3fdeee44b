"""Stop-word removal for search phrases, with Spark ML's built-in English list."""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def remove_stop_words(rows: DataFrame, text_col: str = "cleaned", language: str = "english") -> DataFrame:
    """``text_col`` with stop words removed, ignoring case; word order and case are kept.

    The phrase is split on spaces (a cleaned phrase holds only letters, digits and single
    spaces), filtered by the JVM-side remover and joined back with single spaces.
    """
    words = rows.withColumn("_words", F.filter(F.split(F.col(text_col), " "), lambda w: w != ""))
    remover = StopWordsRemover(
        inputCol="_words",
        outputCol="_kept",
        stopWords=StopWordsRemover.loadDefaultStopWords(language),
        caseSensitive=False,
    )
    kept = remover.transform(words)
    return kept.withColumn(text_col, F.array_join("_kept", " ")).drop("_words", "_kept")
