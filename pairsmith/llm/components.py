"""Connected components of an edge list, computed by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The algorithm converges in few
iterations even for long chains, and the number of edges never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairsmith.llm.frames import checkpoint_table
from pairsmith.operators.skew import lookup_join


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum neighbour, if it is smaller."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("high", "low")
    joined = lookup_join(edges, min_neighbours, ["low"], "left", identity=["high"])
    return joined.select("high", F.coalesce("lowest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = lookup_join(
        edges, _find_min_neighbours(edges), ["high"], "inner", identity=["low"]
    )
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(
        new_high.alias("high"), F.col("lowest").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("degree")
    )
    return nodes.filter("is_high = 1 AND degree > 1").count() == 0


def connected_components(pairs: DataFrame) -> DataFrame:
    """Given two ID columns, return each non-root `node` with its `root`, the smallest ID in its component."""
    endpoints = [
        F.greatest(*pairs.columns).alias("high"),
        F.least(*pairs.columns).alias("low"),
    ]
    edges = checkpoint_table(
        pairs.select(endpoints).filter("high > low").distinct(), "links"
    )
    step, next_step = _small_star, _large_star
    while not _is_star_forest(edges):
        edges = checkpoint_table(step(edges), "links")
        step, next_step = next_step, step
    return edges.toDF("node", "root")
