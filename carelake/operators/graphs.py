"""Graph algorithms that traverse paths of any length in a logarithmic number of iterations.

Each iteration is materialized to shared storage, so plans stay short and a lost executor only
forces one iteration to be recomputed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    posexplode,
    struct,
    when,
    zeroifnull,
)

from carelake.operators.joins import lookup_join
from carelake.session import materialize

_JUMPS_PER_PASS = 3


def resolve_chains(edges: DataFrame) -> DataFrame:
    """Follow acyclic `node` -> `target` edges to return each `node`, its chain's `end` and `hops`.

    Each node must have at most one outgoing edge. Uses pointer jumping: each iteration advances
    a node's pointer by following several pointers from the previous iteration.
    """
    chains = materialize(
        edges.select(
            "node",
            col("target").alias("end"),
            lit(1).cast("long").alias("hops"),
            lit(False).alias("finished"),
        )
    )
    while not (unresolved := chains.filter(~col("finished"))).isEmpty():
        successors = chains.select(
            struct("end", "hops", "finished").alias("onward"), col("node").alias("end")
        )
        for _ in range(_JUMPS_PER_PASS):
            unresolved = lookup_join(unresolved, successors, "end").select(
                "node",
                coalesce("onward.end", "end").alias("end"),
                (col("hops") + zeroifnull("onward.hops")).alias("hops"),
                coalesce("onward.finished", lit(True)).alias("finished"),
            )
        chains = materialize(
            chains.filter("finished").unionByName(unresolved).hint("rebalance")
        )
    return chains.drop("finished")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each node's `component` (its minimum node ID) for undirected `node` - `other` edges.

    The minimum nodes themselves are omitted. Uses the alternating large-star/small-star algorithm
    of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Neighbourhoods are
    only aggregated to their minimum, never collected, and the number of edges never grows.
    """
    directed_edges = materialize(
        edges.filter(col("node") != col("other"))
        .select(
            greatest("node", "other").alias("node"),
            least("node", "other").alias("other"),
        )
        .distinct()
    )
    while not _is_forest_of_stars(directed_edges):
        directed_edges = materialize(_small_star(_large_star(directed_edges)))
    return directed_edges.withColumnRenamed("other", "component")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("other").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "other")
    joined = lookup_join(edges, min_neighbours, "other")
    return joined.select("node", coalesce("least", "other").alias("other")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the minimum among them."""
    joined = lookup_join(edges, _min_neighbours(edges), "node")
    source = when(col("other") == col("least"), col("node")).otherwise(col("other"))
    return joined.select(source.alias("node"), col("least").alias("other")).distinct()


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has out-degree 1 and in-degree 0."""
    nodes = edges.select(posexplode(array("node", "other")).alias("is_lower", "node"))
    degrees = nodes.groupBy("node").agg(
        F.min("is_lower").alias("is_root"), count("*").alias("n")
    )
    return degrees.filter((col("is_root") == 0) & (col("n") > 1)).isEmpty()
