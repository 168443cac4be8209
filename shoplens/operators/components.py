"""Connected components of a graph given as links, without gathering any neighbourhood.

Alternates the two star steps of Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014): each step is one least-neighbour aggregation and one join, so a vertex
with very many links is spread over tasks by partial aggregation and skew-join splitting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.sources.scratch import stored


def _large_star(links: DataFrame) -> DataFrame:
    """Link every greater neighbour of a vertex to the least vertex around it."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link a vertex and its lesser neighbours to the least of them."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    return (links.join(least, "a").select(F.explode(F.array(
        F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("x"))
        .select("x.*").where("a > b").distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for each vertex of ``links`` (columns a, b) that is not the least of
    its component; ``component`` is that least vertex.  Null and self links are ignored."""
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    while True:
        # A forest of stars has no vertex that is both an inner end and an outer end, and
        # each outer end has one link.
        inner = links.select(F.col("b").alias("id"), F.lit(0).alias("outer"), F.lit(1).alias("inner")).distinct()
        ends = links.select(F.col("a").alias("id"), F.lit(1).alias("outer"), F.lit(0).alias("inner")).union(inner)
        mixed = ends.groupBy("id").agg(F.sum("outer").alias("o"), F.max("inner").alias("i")).where("o > 1 OR o + i > 1")
        if mixed.isEmpty():
            return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
        links = stored(_small_star(_large_star(links)), "links")
