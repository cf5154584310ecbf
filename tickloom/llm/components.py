"""Distributed connected components for graphs too large for a single machine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, least

from tickloom.sources.scratch import ScratchDirectory


def connected_components(edge_list: DataFrame, scratch: ScratchDirectory) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its component; roots have no row.

    `edge_list` has two columns of node ids. In each iteration a node takes its smallest neighbour as
    its parent, shortcuts to its grandparent, and moves its other edges to the parent (Liu and Tarjan,
    2019). The edge count never grows and path lengths shrink geometrically. Both joins read
    materialized tables, so Spark can split the skewed partitions of high-degree nodes.
    """
    edges = scratch.keep(
        _orient_edges(edge_list, *map(col, edge_list.columns)).distinct()
    )
    while not edges.isEmpty():
        parents = scratch.keep(edges.groupBy("node").agg(F.min("root").alias("parent")))
        edges_with_parents = edges.join(parents, "node").join(
            parents.toDF("root", "beyond"), "root", "left"
        )
        shortcut_edges = _orient_edges(
            edges_with_parents,
            expr("IF(root = parent, node, parent)"),
            coalesce("beyond", "root"),
            expr("root != parent OR beyond IS NOT NULL").alias("moved"),
        )
        edges = scratch.keep(
            shortcut_edges.groupBy("node", "root").agg(F.max("moved").alias("moved"))
        )
        if edges.filter("moved").isEmpty():
            break
    return edges.select("node", "root")


def _orient_edges(
    df: DataFrame, src: Column, dst: Column, *extra_cols: Column
) -> DataFrame:
    endpoints = [greatest(src, dst).alias("node"), least(src, dst).alias("root")]
    return df.select(*endpoints, *extra_cols).filter("node != root")
