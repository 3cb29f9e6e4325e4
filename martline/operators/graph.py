"""Join-based graph traversal for paths of any length, in a logarithmic number of iterations.

Each iteration is materialized to the shared scratch directory to truncate lineage and survive executor loss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martline.operators.keyed import lookup_join
from martline.sources.scratch import materialize


def find_chain_ends(edges: DataFrame) -> DataFrame:
    """Follow ``(node, successor)`` edges, one per node, to their terminal nodes and return ``(node, last, hops)``.

    ``last`` and ``hops`` are null if the path enters a cycle. Each iteration doubles the distance covered and resolves
    at least one path while acyclic ones remain, so an iteration that resolves none proves the rest lead to cycles.
    """
    paths = materialize(
        edges.selectExpr("node", "successor AS last", "1L AS hops", "false AS ended")
    )
    prev_open_count, open_count = None, paths.count
    while open_count not in (0, prev_open_count):
        paths = materialize(_pointer_jump(paths.rows), open=F.count_if(~F.col("ended")))
        prev_open_count = open_count
        open_count = paths.totals["open"]
    return paths.rows.selectExpr(
        "node", "if(ended, last, NULL) AS last", "if(ended, hops, NULL) AS hops"
    )


def _pointer_jump(paths: DataFrame) -> DataFrame:
    """Extend each path with the one starting at its last node, or mark it as ended if there is none."""
    next_paths = paths.selectExpr("node AS last", "struct(last, hops, ended) AS onward")
    return lookup_join(paths, next_paths, ["last"]).selectExpr(
        "node",
        "coalesce(onward.last, last) AS last",
        "hops + coalesce(onward.hops, 0) AS hops",
        "coalesce(onward.ended, true) AS ended",
    )


def component_roots(edges: DataFrame) -> DataFrame:
    """Find the connected components of undirected ``(node, other)`` edges and return ``(node, root)``.

    The root is the smallest node in a component and has no row of its own. Alternates the large-star and small-star
    steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never grows and
    neighbours are only ever aggregated to their minimum, so high-degree nodes are not a bottleneck.
    """
    oriented = edges.filter("node != other").selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS other"
    )
    edges = materialize(oriented.distinct()).rows
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges))).rows
    return edges.withColumnRenamed("other", "root")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("other").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if it has a smaller one."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "other")
    return lookup_join(edges, min_neighbours, ["other"]).selectExpr(
        "node", "coalesce(lowest, other) AS other"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    joined = lookup_join(edges, _min_neighbours(edges), ["node"])
    return joined.selectExpr(
        "if(other = lowest, node, other) AS node", "lowest AS other"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, node, true, other, false) AS (id, is_upper)")
    not_converged = F.bool_or("is_upper") & (F.count("*") > 1)
    return (
        endpoints.groupBy("id")
        .agg(not_converged.alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )
