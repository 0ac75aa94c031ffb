"""Iterative graph algorithms implemented with joins and aggregations.

Each iteration is materialized to truncate lineage, so losing an executor only recomputes that iteration.
Adjacency lists are never collected: high-degree nodes are handled with partial aggregation and salted joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    stack,
    struct,
    when,
)

from streamlens.operators.skew import salted_left_join, with_group_aggregate
from streamlens.sources.scratch import materialize


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Label each non-isolated ``node`` with its ``component`` (the minimum node ID) and the component's ``size``."""
    links = component_links(edges, left, right)
    roots = links.select(col("component").alias("node"), "component").distinct()
    labelled = with_group_aggregate(
        links.unionByName(roots), "size", F.sum, lit(1), by="component", spread="node"
    )
    return labelled.select("node", "component", "size")


def component_links(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Return a materialized mapping from each non-root ``node`` to its ``component`` root, the minimum node ID.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014), until every component is a star. Paths shrink geometrically and the edge count never grows.
    """
    links = edges.select(
        greatest(left, right).alias("high"), least(left, right).alias("low")
    )
    links = materialize(links.filter(col("high") != col("low")).distinct(), "links")
    while not (
        inner_nodes := materialize(_inner_nodes(links), "inner-nodes")
    ).isEmpty():
        links = materialize(_small_star(_large_star(links, inner_nodes)), "links")
    return links.select(col("high").alias("node"), col("low").alias("component"))


def _inner_nodes(links: DataFrame) -> DataFrame:
    """Return the nodes that are neither a star centre nor a leaf, each with its ``smallest`` neighbour."""
    endpoints = links.select(
        stack(lit(2), "high", "low", "low", lit(None)).alias("node", "smaller")
    )
    nodes = endpoints.groupBy("node").agg(
        F.min("smaller").alias("smallest"), count("*").alias("degree")
    )
    return nodes.filter(col("smallest").isNotNull() & (col("degree") > 1)).drop(
        "degree"
    )


def _large_star(links: DataFrame, inner_nodes: DataFrame) -> DataFrame:
    """Reconnect each inner node's larger neighbours to its smallest neighbour."""
    joined = salted_left_join(
        links, inner_nodes.withColumnRenamed("node", "low"), by="low", spread="high"
    )
    return joined.select("high", coalesce("smallest", "low").alias("low"))


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    new_high = when(col("low") == col("smallest"), col("high")).otherwise(col("low"))
    stars = with_group_aggregate(
        links, "smallest", F.min, "low", by="high", spread="low"
    )
    return stars.select(new_high.alias("high"), col("smallest").alias("low")).distinct()


def find_roots(nodes: DataFrame) -> DataFrame:
    """Resolve the ``root`` and ``depth`` of each ``node`` by following ``parent`` pointers.

    A node whose parent is null or missing is a root. Nodes that lead into a cycle get nulls. Pointer jumping
    doubles the distance covered in each iteration, so a chain of a million nodes takes twenty iterations.
    """
    nodes = materialize(nodes, "parents")
    is_resolved = col("done")
    roots = nodes.filter(col("parent").isNull()).select(
        "node", col("node").alias("root"), lit(0).alias("depth")
    )
    parents = nodes.select(
        col("node").alias("parent"), col("parent").isNull().alias("is_root")
    )
    is_orphan = col("is_root").isNull()
    pointers = salted_left_join(
        nodes.dropna(subset="parent"), parents, by="parent", spread="node"
    ).select(
        "node",
        when(is_orphan, col("node")).otherwise(col("parent")).alias("target"),
        (~is_orphan).cast("bigint").alias("depth"),
        (is_orphan | col("is_root")).alias("done"),
    )
    pointers = materialize(pointers, "jumps")
    prev_remaining = None
    # Each iteration resolves at least one node unless all remaining nodes lead into a cycle.
    while (remaining := pointers.filter(~is_resolved).count()) not in (
        0,
        prev_remaining,
    ):
        prev_remaining = remaining
        next_hops = pointers.select(
            col("node").alias("target"),
            struct("target", "depth", "done").alias("onward"),
        )
        advanced = salted_left_join(
            pointers.filter(~is_resolved), next_hops, by="target", spread="node"
        ).select(
            "node",
            "onward.target",
            (col("depth") + col("onward.depth")).alias("depth"),
            "onward.done",
        )
        pointers = materialize(
            pointers.filter(is_resolved).unionByName(advanced), "jumps"
        )
    cols = [
        when(is_resolved, col(column)).alias(name)
        for column, name in (("target", "root"), ("depth", "depth"))
    ]
    return roots.unionByName(pointers.select("node", *cols))
