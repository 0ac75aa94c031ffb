"""Tests for graph algorithms on topologies that stress performance or correctness."""

from __future__ import annotations

import random

import pytest

from streamlens.operators import walks
from streamlens.operators.graphs import connected_components, find_roots


def test_connected_components_handles_shuffled_chain_star_and_cycle(spark):
    chain = random.Random(1).sample(range(300), 300)
    star_edges = [(999, n) for n in range(900, 999)]
    cycle_edges = [(500, 501), (501, 502), (502, 500)]
    edges = [*zip(chain, chain[1:]), *star_edges, *cycle_edges, (700, 700)]
    components_df = connected_components(
        spark.createDataFrame(edges * 2, "a int, b int"), "a", "b"
    )
    expected_components = [range(300), range(500, 503), range(900, 1000)]
    assert sorted(components_df.collect()) == [
        (node, component[0], len(component))
        for component in expected_components
        for node in component
    ]


def test_find_roots_handles_deep_chain_orphan_and_cycles(spark):
    parents = {
        0: None,
        **{n: n - 1 for n in range(1, 130)},
        200: 404,
        201: 200,
        300: 300,
        301: 302,
        302: 301,
        303: 302,
    }
    roots_df = find_roots(
        spark.createDataFrame(list(parents.items()), "node bigint, parent bigint")
    )
    rootless_rows = [(node, None, None) for node in range(300, 304)]
    assert sorted(roots_df.collect()) == [
        *[(n, 0, n) for n in range(130)],
        (200, 200, 0),
        (201, 200, 1),
        *rootless_rows,
    ]


def test_page_rank_handles_self_loop_cycle_and_dangling_node(spark):
    nodes_df = spark.createDataFrame([(node,) for node in "abcd"], "node string")
    edges_df = spark.createDataFrame(
        [("a", "a", 1.0), ("b", "c", 1.0), ("c", "b", 1.0)],
        ["source", "target", "weight"],
    )
    cycle_score = 1 / 0.15
    expected = {
        node: score / (3 * cycle_score + 1)
        for node, score in zip("abcd", [cycle_score, cycle_score, cycle_score, 1])
    }
    assert dict(walks.page_rank(nodes_df, edges_df).collect()) == pytest.approx(
        expected, rel=1e-3
    )


def test_sharded_hub_propagates_probability_once_per_edge(spark, monkeypatch):
    monkeypatch.setattr(walks, "EDGES_PER_SHARD", 3)
    edges = [
        *[(n, 0, 0.5) for n in range(1, 20)],
        (20, 1, 0.5),
        (21, 20, 0.5),
        (0, 1, 1.0),
    ]
    goals_df = spark.range(1).toDF("node")
    probabilities_df = walks.reach_probability(
        goals_df, spark.createDataFrame(edges, ["source", "target", "weight"]), moves=2
    )
    assert dict(probabilities_df.collect()) == {
        0: 1.0,
        **dict.fromkeys(range(1, 20), 0.5),
        20: 0.25,
    }
