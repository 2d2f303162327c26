"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
number of iterations grows with the logarithm of a component's size, not with its diameter, and the
number of edges never grows.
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
    posexplode,
    when,
)

from forecourt.operators.joins import lookup_join
from forecourt.scratch import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to its `root`, the minimum node in its component.

    Roots, including isolated nodes, are omitted from the result.
    """
    endpoint_columns = edge_list.columns
    edges = materialize(
        edge_list.select(
            greatest(*endpoint_columns).alias("node"),
            least(*endpoint_columns).alias("parent"),
        )
        .filter(col("node") != col("parent"))
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(edges))
        edges = materialize(_large_star(edges))
    return edges.withColumnRenamed("parent", "root")


def _min_parent_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each node's minimum parent, and attach its other parents to that minimum."""
    child = when(col("parent") == col("lowest"), col("node")).otherwise(col("parent"))
    return (
        lookup_join(edges, _min_parent_per_node(edges), ["node"])
        .select(child.alias("node"), col("lowest").alias("parent"))
        .distinct()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's minimum parent, if there is one."""
    grandparents = _min_parent_per_node(edges).withColumnRenamed("node", "parent")
    return (
        lookup_join(edges, grandparents, ["parent"], "left")
        .select("node", coalesce("lowest", "parent").alias("parent"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child node appears in exactly one edge."""
    endpoints = edges.select(
        posexplode(array("parent", "node")).alias("is_child", "end")
    )
    node_stats = endpoints.groupBy("end").agg(
        F.max("is_child").alias("is_child"), count("*").alias("edges")
    )
    return node_stats.filter((col("is_child") == 1) & (col("edges") > 1)).isEmpty()
