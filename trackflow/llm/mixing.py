"""Mixing sources to target weights with whole documents.

Each source's target is a share of all words; over its size it says how often each of its
documents should be taken, such as 1.3 times. Documents are taken once or twice so that the
counts add up: fractions are rounded in pairs (pivotal sampling). Of two fractions one
becomes 0 or 1 by a random draw that keeps both means, and the other carries the rest on.

Groups of documents of one source and like size are rounded side by side, each leaves one
fraction, and these are gathered and rounded again until a source has one left. As partners
have like sizes, the number of words stays near its mean too. Only DataFrame functions run.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackflow.session import run_dir

#: Fractions that are rounded one after the other in one group.
GROUP = 256
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words parted by space or ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (3, 1, 2), total_share: float = 1.5, most: float = 2.0) -> DataFrame:
    """``source, source_size, target`` from ``source, source_size``, one row per source.

    Sources in code-point order, null last, take the weights in turn and share total_share
    of all sizes by them. No target exceeds ``most`` times its source's size; what that
    cuts off is shared again by weight among the others. The table has one row per source,
    so one task orders it.
    """
    every = Window.partitionBy()
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    rows = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")))
    rows = rows.withColumn("cap", most * F.col("source_size")).withColumn("at", F.row_number().over(Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())))
    before = Window.orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.orderBy("at").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    # What a unit of weight gets if exactly the sources before are at their caps; the greatest is right.
    level = (total_share * F.sum("source_size").over(every) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    rows = rows.withColumn("level", level).withColumn("level", F.max("level").over(every))
    return rows.select("source", "source_size", F.least("cap", F.col("weight") * F.col("level")).alias("target"))


def mix(docs: DataFrame, size: Column, source: str = "source", seed: int = 0, key: str = "doc_id", **shares) -> DataFrame:
    """The documents with ``size, source_size, target, copies`` and ``taken``, the words their copies bring.

    An input column of the same name as an added one is replaced. shares are arguments of
    source_targets. Copies are the whole part of target / source_size, and one more where
    the rounding says so. Draws depend on seed, key and size only, so reruns agree; rows
    that agree in these are interchangeable, and take their number as read if there are very many. Documents of size 0 have no copies. A null
    source is a source of its own. An empty table gives an empty table.
    """
    spark = docs.sparkSession
    path = run_dir(spark, "mixed")
    docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.struct(*[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(docs.columns)]).alias("doc"),
        F.col(f"`{source}`").cast("string").alias("source"),
        F.xxhash64(F.lit(seed), F.col(f"`{key}`").cast("string"), size).alias("draw"),
        size.cast("bigint").alias("size"),
    ).write.option("compression", "zstd").parquet(path)
    rows = spark.read.parquet(path)
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    # Few rows, one per source, but used by every level below.
    targets = source_targets(sizes, **shares).withColumn("times", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)).checkpoint()
    with_target = rows.join(targets.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))).drop("s")
    part = F.col("times") - F.floor("times")
    # Sizes within an eighth of a power of two are alike.
    like = F.floor(8 * F.log2(F.col("size"))).cast("int")
    open_ = with_target.filter((F.col("size") > 0) & (part > 1e-9)).select(
        F.xxhash64(F.col("source").isNull(), "source").alias("source"), like.alias("like"), "row", "draw", "size", part.alias("part")
    )
    # Rows that repeat one key and size very often would all be in one group, so they draw by their number as well.
    often = open_.groupBy("draw").count().filter(F.col("count") > GROUP).select("draw", F.lit(True).alias("often"))
    own = F.when(F.col("often"), F.xxhash64("draw", "row")).otherwise(F.col("draw"))
    open_ = open_.join(often, "draw", "left").withColumn("draw", own).drop("often")
    rounded = _round(open_)
    extra = rounded.filter("taken").select("row", F.lit(1).alias("extra"))
    copies = F.when(F.col("size") > 0, F.floor("times") + F.coalesce("extra", F.lit(0))).otherwise(0).cast("int")
    added = {"size": F.col("size"), "source_size": F.col("source_size"), "target": F.col("target"), "copies": copies, "taken": copies * F.col("size")}
    return with_target.join(extra, "row", "left").select(
        *[F.col(f"doc.c{i}").alias(c) for i, c in enumerate(docs.columns) if c not in added],
        *[v.alias(c) for c, v in added.items()],
    )


def _round(open_: DataFrame) -> DataFrame:
    """``row, taken`` for every row of ``source, like, row, draw, size, part``."""
    most = open_.groupBy("source", "like").count().agg(F.max("count")).first()[0] or 1
    done = []
    # Each level leaves one fraction per group; the last gathers the size classes of a source.
    levels = max(1, math.ceil(math.log(most, GROUP / 2)))
    for level in range(levels + 1):
        last = level == levels
        groups = 1 if last else max(1, math.ceil(most / (GROUP / 2) ** (level + 1)))
        keys = ["source"] if last else ["source", "like", F.pmod(F.xxhash64("draw", F.lit(level)), F.lit(groups)).alias("group")]
        item = F.struct(-F.col("size"), "draw", "row", "part", "like")
        packed = open_.groupBy(*keys).agg(F.sort_array(F.collect_list(item)).alias("items")).select(
            "source", _pivot(F.col("items"), level).alias("out")
        ).checkpoint()
        done.append(packed.select(F.explode("out.done").alias("d")).select("d.row", "d.taken"))
        left = packed.select("source", "out.carry.*")
        if last:
            done.append(left.select("row", (_uniform(F.col("draw"), -1) < F.col("part")).alias("taken")))
        else:
            open_ = left
    out = done[0]
    for more in done[1:]:
        out = out.unionByName(more)
    return out


def _uniform(draw: Column, level: int) -> Column:
    """A number from 0 to 1 that follows from the row's draw."""
    return F.shiftrightunsigned(F.xxhash64(draw, F.lit(f"level {level}")), 11).cast("double") / float(1 << 53)


def _pivot(items: Column, level: int) -> Column:
    """Round ordered items pair by pair: those done, and the one that carries the rest."""
    kind = "struct<row:bigint,draw:bigint,size:bigint,like:int,part:double>"
    carry = lambda x: F.struct(x["row"].alias("row"), x["draw"].alias("draw"), (-x["col1"]).alias("size"), x["like"].alias("like"), x["part"].alias("part")).cast(kind)

    def step(state: Column, x: Column) -> Column:
        a, b = state["carry"], carry(x)
        both = a["part"] + b["part"]
        up = both >= 1
        # Below 1 one gets nothing and the other all; from 1 on one gets 1 and the other the rest.
        # What was carried can be exactly 0; two such parts have no share to draw by.
        share = F.when(up, (1 - b["part"]) / (2 - both)).when(both > 0, a["part"] / both).otherwise(0.0)
        first = _uniform(b["draw"], level) < share
        rest = F.when(up, both - 1).otherwise(both)
        ends = first == up
        settled = F.struct(F.when(ends, a["row"]).otherwise(b["row"]).alias("row"), up.alias("taken"))
        on = F.when(ends, b).otherwise(a)
        return F.struct(
            F.struct(on["row"].alias("row"), on["draw"].alias("draw"), on["size"].alias("size"), on["like"].alias("like"), rest.alias("part")).cast(kind).alias("carry"),
            F.concat(state["done"], F.array(settled)).cast("array<struct<row:bigint,taken:boolean>>").alias("done"),
        )

    start = F.struct(carry(items[0]).alias("carry"), F.array().cast("array<struct<row:bigint,taken:boolean>>").alias("done"))
    return F.aggregate(F.slice(items, 2, F.size(items)), start, step)
