"""Connected components, and those of the artist co-credit graph.

There, edges come from credits: each artist of a track is linked to the track's smallest artist
id, a star per track, so a track with many artists never emits all pairs. Components are
found by alternating large-star and small-star rounds (Kiveris et al., "Connected
Components in MapReduce and Beyond", 2014), which converge in O(log^2 n) rounds. Each
round is two joins with a group-by each; edges are kept with their smaller node first and
checkpointed to cut lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackflow.session import shared_dir


def _undirected(edges: DataFrame) -> DataFrame:
    """Each edge once as (u, v) with u < v."""
    return edges.select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")).filter("u != v").distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of u to the smallest node of u's closed neighbourhood."""
    ends = edges.select(F.inline(F.array(F.struct("u", "v"), F.struct(F.col("v").alias("u"), F.col("u").alias("v")))))
    smallest = ends.groupBy("u").agg(F.min("v").alias("m"))
    return edges.join(smallest, "u").select(F.least("m", "u").alias("u"), "v")


def _small_star(edges: DataFrame) -> DataFrame:
    """Link v and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("v").agg(F.min("u").alias("m"))
    # The edge to the smallest neighbour stays and links v itself.
    other = F.when(F.col("u") == F.col("m"), F.col("v")).otherwise(F.col("u"))
    return edges.join(smallest, "v").select(F.col("m").alias("u"), other.alias("v")).distinct()


def _all_stars(edges: DataFrame) -> bool:
    """Whether every node is either the smaller end of all its edges or the larger end of a single one."""
    ends = edges.select(F.inline(F.array(F.struct(F.col("u").alias("node"), F.lit(0).alias("larger")), F.struct(F.col("v").alias("node"), F.lit(1).alias("larger")))))
    per_node = ends.groupBy("node").agg(F.sum("larger").alias("larger"), F.min("larger").alias("least"))
    return not per_node.filter("larger > 1 or larger = 1 and least = 0").head(1)


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``node, component``: component is the smallest node of the node's component.

    ``nodes`` has a column ``node``; ``edges`` has ``u, v``. Nodes without edges are their
    own component.
    """
    shared_dir(edges.sparkSession)
    current = _undirected(edges).checkpoint(eager=True)
    # In the end every component is a star around its smallest node.
    while not _all_stars(current):
        current = _small_star(_large_star(current).checkpoint(eager=True)).checkpoint(eager=True)
    return nodes.select("node").distinct().join(
        current.select(F.col("v").alias("node"), F.col("u").alias("component")), "node", "left"
    ).select("node", F.coalesce("component", "node").alias("component"))


def artist_components(tracks: DataFrame) -> DataFrame:
    """``artist_id, component, size`` over the co-credit graph of the catalog."""
    credits = tracks.select("id_track", F.explode(F.coalesce("artists", F.array())).alias("a")).select(
        "id_track", F.col("a.id").alias("artist")
    ).filter(F.col("artist").isNotNull())
    hubs = credits.groupBy("id_track").agg(F.min("artist").alias("hub"))
    edges = credits.join(hubs, "id_track").select(F.col("artist").alias("u"), F.col("hub").alias("v"))
    comps = connected_components(credits.select(F.col("artist").alias("node")), edges)
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comps.join(sizes, "component").select(
        F.col("node").alias("artist_id"), "component", F.col("size").cast("bigint").alias("size")
    )
