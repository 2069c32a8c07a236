"""Connected components by alternating large-star and small-star steps (Kiveris et al., SoCC 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from venturelake.operators.joins import lookup_join
from venturelake.runtime import materialize


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to its component's root (smallest node), given edges (`node`, `parent`) with `parent < node`.

    Roots have no output row. No step increases the edge count or collects a node's neighbours, and the number of steps
    is logarithmic in the longest path. Each step is materialized, so losing an executor recomputes only one step.
    """
    edges = materialize(edges.select("node", "parent").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_large_star(edges))
        if _is_star_forest(edges):
            break
        edges = materialize(_small_star(edges))
    return edges


def merge_components(components: DataFrame, root_edges: DataFrame) -> DataFrame:
    """Update a `find_connected_components` result with additional edges between component roots."""
    merged_roots = find_connected_components(root_edges)
    joined = lookup_join(components, merged_roots.toDF("parent", "root"), "parent")
    return joined.select("node", coalesce("root", "parent").alias("parent")).union(
        merged_roots
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Run a large-star step: link each node to the smallest parent of its parent."""
    min_parents = edges.groupBy(col("node").alias("parent")).agg(
        F.min("parent").alias("lowest")
    )
    return (
        lookup_join(edges, min_parents, "parent")
        .select("node", coalesce("lowest", "parent").alias("parent"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Run a small-star step: link each node and its other parents to its smallest parent."""
    min_parents = edges.groupBy("node").agg(F.min("parent").alias("lowest"))
    child = when(col("parent") == col("lowest"), col("node")).otherwise(col("parent"))
    return (
        lookup_join(edges, min_parents, "node")
        .select(child.alias("node"), col("lowest").alias("parent"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    endpoints = edges.select(
        posexplode(array("parent", "node")).alias("is_child", "id")
    )
    degrees = endpoints.groupBy("id").agg(
        F.max("is_child").alias("is_child"), count("*").alias("links")
    )
    return degrees.filter((col("is_child") == 1) & (col("links") > 1)).isEmpty()
