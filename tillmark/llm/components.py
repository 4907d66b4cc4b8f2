"""Connected components using the alternating large-star/small-star algorithm of Kiveris et al. (2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tillmark.llm.frames import materialize_coalesced
from tillmark.operators.joins import skew_join


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the minimum node of its component, given edges from a `node` to a smaller `parent`.

    The minimum node itself has no output row. Neighbours are reduced by partial aggregation and hot keys are split in
    the joins, so no task holds an entire component. Converges in at most log^2(n) iterations for n nodes.
    """
    edges = materialize_coalesced(edges.select("node", "parent").distinct())
    while not _is_star_forest(edges):
        edges = materialize_coalesced(_small_star(_large_star(edges)))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    min_parents = edges.groupBy(col("node").alias("parent")).agg(
        F.min("parent").alias("smallest")
    )
    return skew_join(edges, min_parents, ["parent"], "left").selectExpr(
        "node", "coalesce(smallest, parent) AS parent"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_parents = edges.groupBy("node").agg(F.min("parent").alias("smallest"))
    joined = skew_join(edges, min_parents, ["node"])
    return joined.selectExpr(
        "if(parent = smallest, node, parent) AS node", "smallest AS parent"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a parent has degree 1."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (node, has_parent)"
    )
    return (
        endpoints.groupBy("node")
        .agg(expr("bool_or(has_parent) AND count(1) > 1 AS loose"))
        .where("loose")
        .isEmpty()
    )
