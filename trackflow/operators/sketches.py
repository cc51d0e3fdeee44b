"""One-pass estimates with bounded error: distinct accounts, heavy-hitter tracks, quantiles,
and uniform samples. Each sketch is built per partition and merged, so no group is ever
gathered whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch; 1% keeps days within 5%.
DISTINCT_RSD = 0.01
# Counters kept by the frequent-items sketch; its error is about 3.5/counters of all rows.
TOP_ITEMS_TRACKED = 10_000
# Accuracy of the quantile sketch; the rank error is about 1/accuracy.
QUANTILE_ACCURACY = 10_000
QUARTILES = (0.25, 0.5, 0.75, 0.9)


def approx_distinct_per_day(rows: DataFrame, day: str, value: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    """HyperLogLog++ estimate of distinct ``value`` per ``day``; rows without a day are left out."""
    return rows.filter(F.col(day).isNotNull()).groupBy(day).agg(
        F.approx_count_distinct(value, rsd).alias("est")
    )


def approx_top_items(rows: DataFrame, item: str, k: int = 20, tracked: int = TOP_ITEMS_TRACKED) -> DataFrame:
    """The k most frequent items and their estimated counts, from a mergeable frequent-items sketch."""
    top = rows.agg(F.expr(f"approx_top_k({item}, {int(k)}, {int(tracked)})").alias("top"))
    return top.select(F.inline("top")).select(
        F.col("item").alias(item), F.col("count").cast("bigint").alias("est")
    )


def approx_quantiles(rows: DataFrame, metrics: Sequence[str], qs: Sequence[float] = QUARTILES,
                     accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quantiles of each metric, nulls left out; one sketch per metric."""
    long = rows.select(
        F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics]))
    ).filter(F.col("value").isNotNull())
    q_array = F.array(*[F.lit(float(q)) for q in qs])
    per = long.groupBy("metric").agg(F.percentile_approx("value", q_array, accuracy).alias("values"))
    return per.select(
        "metric", F.inline(F.arrays_zip(q_array.alias("q"), F.col("values").alias("value")))
    ).select("metric", F.col("q").cast("double"), F.col("value").cast("double"))


def bernoulli_sample(rows: DataFrame, fraction: float, seed: int | None = None) -> DataFrame:
    """Each row kept independently with probability ``fraction``."""
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    return rows.sample(withReplacement=False, fraction=fraction, seed=seed)
