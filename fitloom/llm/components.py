"""Distributed connected components for graphs of any size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    when,
)

from fitloom import storage
from fitloom.llm.rows import join_groups


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in the edge list (`low`, `high`) with its `root`, the smallest node in its component.

    In each iteration, a node's parent is the minimum of itself and its neighbours. Edges to a parent are relinked
    to the grandparent, and all other edges to the parents of their endpoints. This preserves the components, halves
    the tree depth and never adds an edge. At convergence, every component is a star centred on its root.
    """
    edges = storage.stage(
        edges.select("low", "high", lit(True).alias("moved")).distinct(), "links"
    )
    while not edges.filter("moved").isEmpty():
        edges = storage.stage(_relink_to_parents(edges), "links")
    roots = edges.selectExpr("low AS node", "low AS root").distinct()
    return edges.selectExpr("high AS node", "low AS root").unionByName(roots)


def _relink_to_parents(edges: DataFrame) -> DataFrame:
    endpoints = edges.select(explode(array("low", "high")).alias("key"), "low")
    parents = endpoints.groupBy("key").agg(
        F.min("low").alias("parent"), count("*").alias("size")
    )
    parents = storage.stage(parents, "parents")
    edges_with_parents = join_groups(
        edges, parents, "low", spread_by="high", name="of_low"
    )
    edges_with_parents = join_groups(
        edges_with_parents, parents, "high", spread_by="low", name="of_high"
    )

    new_src = col("of_low.parent")
    new_dst = when(col("of_high.parent") == col("low"), col("high")).otherwise(
        col("of_high.parent")
    )
    relinked_edges = edges_with_parents.select(
        least(new_src, new_dst).alias("low"),
        greatest(new_src, new_dst).alias("high"),
        ((new_src != col("low")) | (new_dst != col("high"))).alias("moved"),
    )
    return (
        relinked_edges.filter("low < high")
        .groupBy("low", "high")
        .agg(bool_or("moved").alias("moved"))
    )
