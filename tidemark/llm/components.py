"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import written


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node: ``(node, root)``.

    ``edges`` has two columns of one orderable type. Null ends, loops, repeats
    and direction don't matter; a node without an edge to another node has no
    row. Small-star and large-star steps alternate, each hanging neighbours on the
    smallest one, until no node has several smaller neighbours. The graph is a
    forest then, and every node looks up the node above the one above it until
    all hang on their root. The number of steps grows with the logarithm of the
    graph and no task holds a node's neighbours.
    """
    a, b = (F.col(c) for c in edges.columns)
    links = written(edges.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")), "links")
    while True:
        least = written(links.groupBy("u").agg(F.min("v").alias("v"), (F.min("v") < F.max("v")).alias("several")), "least")
        if not least.agg(F.max("several")).first()[0]:
            break
        links = written(_large_star(written(_small_star(links, least), "small-star")), "large-star")
    forest = _on_roots(least.select("u", "v"))
    roots = forest.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    return forest.select(F.col("u").alias("node"), F.col("v").alias("root")).union(roots)


def _small_star(links: DataFrame, least: DataFrame) -> DataFrame:
    """Hangs each node and its smaller neighbours on the ``least`` of these."""
    others = links.join(least.where("several").select("u", F.col("v").alias("least")), "u").where(F.col("v") != F.col("least"))
    return others.select(F.col("v").alias("u"), F.col("least").alias("v")).union(least.select("u", "v"))


def _large_star(links: DataFrame) -> DataFrame:
    """Hangs each node's larger neighbours on the smallest of its neighbours and itself."""
    both = links.union(links.select("v", "u"))
    least = written(both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("least")), "least")
    larger = both.join(least, "u").where(F.col("v") > F.col("u"))
    return larger.select(F.col("v").alias("u"), F.col("least").alias("v"))


def _on_roots(forest: DataFrame) -> DataFrame:
    """Hangs every node ``u`` on the root of its tree, where ``v`` is the node above it."""
    moved = True
    while moved:
        above = forest.select(F.col("u").alias("v"), F.col("v").alias("above"))
        found = forest.join(above, "v", "left").select("u", F.coalesce("above", "v").alias("v"), F.col("above").isNotNull().alias("moved"))
        found = written(found, "forest")
        moved = found.agg(F.max("moved")).first()[0]
        forest = found.select("u", "v")
    return forest
