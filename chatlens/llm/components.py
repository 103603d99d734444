"""Connected components of a large graph, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node of each node's component, for all nodes of ``edges`` (a, b) but the smallest ones.

    Every round hangs the larger neighbours of a node, then the smaller ones, on
    its smallest neighbour.  The edges never grow in number, a chain halves each
    round, and a hub with very many edges is only ever a join key that Spark can
    split.  Columns: node, component.
    """
    edges = stored(edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    state = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"),
                                              F.col("m").alias("b"))
        edges = stored(small.distinct(), "edges")
        seen = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if seen == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = seen
