"""Connected components by alternating star contractions.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Long paths shrink by
a constant factor in each iteration. Each step is a per-node minimum followed by a join, so the
neighbours of a high-degree node are never collected in one task.
"""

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

from pricepanel.operators.lookups import join_lookup, disable_broadcast
from pricepanel.sources.staging import stage_result


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return each ``node`` with its ``root``, the smallest node in its component.

    Roots and isolated nodes, including those with only self-loops, are omitted.
    """
    directed_edges = edges.select(
        greatest(src_col, dst_col).alias("node"), least(src_col, dst_col).alias("root")
    )
    current_edges = stage_result(
        directed_edges.filter("node != root").distinct(), "links"
    )
    while not _is_star_forest(current_edges):
        current_edges = stage_result(
            _merge_roots(_compress_paths(current_edges)), "links"
        )
    return current_edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a root appears in exactly one edge."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("has_root", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.max("has_root").alias("has_root"), count("*").alias("links")
    )
    return degrees.filter("has_root = 1 AND links > 1").isEmpty()


def _compress_paths(edges: DataFrame) -> DataFrame:
    """Replace each edge's root with that root's smallest parent, if it has one."""
    parents = edges.groupBy("node").agg(F.min("root")).toDF("root", "parent")
    return join_lookup(edges, disable_broadcast(parents), ["root"]).select(
        "node", coalesce("parent", "root").alias("root")
    )


def _merge_roots(edges: DataFrame) -> DataFrame:
    """Keep each node's edge to its smallest root, and connect its other roots to that root."""
    min_roots = edges.groupBy("node").agg(F.min("root").alias("smallest"))
    child = when(col("root") == col("smallest"), col("node")).otherwise(col("root"))
    joined = join_lookup(edges, disable_broadcast(min_roots), ["node"])
    return joined.select(child.alias("node"), col("smallest").alias("root")).distinct()
