"""Connected components of a graph that Spark holds as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.sources.tables import materialize


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """One row per linked node: ``id`` and ``component``, the smallest id that its links reach.

    ``edges`` has the long columns ``a`` and ``b``, in any order and possibly
    repeated. Large and small stars alternate: each round hangs the neighbours
    of a node under the smallest of them, until every component is one star.
    Each round is a few joins and map-side combined aggregates, stored in the
    shared checkpoint folder, so neither a large component nor a lost executor
    stops it. No edge leaves the executors.
    """
    edges = materialize(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = _state(edges)
    while state[0]:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        edges = materialize(small.where("a <> b").distinct())
        before, state = state, _state(edges)
        if before == state:
            break
    hubs = edges.select(F.col("b").alias("id")).distinct().withColumn("component", F.col("id"))
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(hubs)
