"""Random walks over ``(source, target, weight)`` edges: PageRank and the probability of reaching a goal node."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from streamlens.operators.skew import with_group_aggregate
from streamlens.sources.scratch import materialize

DAMPING = 0.85
# Values are materialized after this many iterations to keep query plans small and recovery fast.
MOVES_PER_PASS = 5
EDGES_PER_SHARD = 100_000


class _PropagationGraph:
    """A graph prepared for iterating ``value = base + sum(weight * value of source)``.

    To avoid skew, a hub's outgoing edges are hashed into shards and its value is replicated to each shard.
    """

    def __init__(self, base: DataFrame, edges: DataFrame) -> None:
        out_edges = edges.select(col("source").alias("node"), lit(1).alias("edge"))
        nodes = base.unionByName(out_edges, allowMissingColumns=True).groupBy("node")
        num_shards = floor(count("edge") / EDGES_PER_SHARD) + 1
        self.start = materialize(
            nodes.agg(F.sum("value").alias("value"), num_shards.alias("shards")),
            "walk-nodes",
        )
        hubs = self.start.filter(col("shards") > 1).select(
            col("node").alias("source"), "shards"
        )
        shard = pmod(xxhash64("target"), coalesce("shards", lit(1)))
        sharded = (
            edges.join(hubs, "source", "left").withColumn("shard", shard).drop("shards")
        )
        self._edges = materialize(sharded, "walk-edges")

    def move(self, values: DataFrame, iterations: int = 1) -> DataFrame:
        """Propagate ``values`` for the given number of iterations. Unreached nodes have a null value."""
        exploded_shard = explode(sequence(lit(0), col("shards") - 1)).alias("shard")
        contribution_cols = [
            col("target").alias("node"),
            (col("value") * col("weight")).alias("value"),
        ]
        for _ in range(iterations):
            sources = values.dropna(subset="value").select(
                col("node").alias("source"), "value", exploded_shard
            )
            contributions = self._edges.join(sources, ["source", "shard"]).select(
                *contribution_cols
            )
            grouped = self.start.unionByName(
                contributions, allowMissingColumns=True
            ).groupBy("node")
            values = grouped.agg(
                F.sum("value").alias("value"), F.max("shards").alias("shards")
            )
        return values


def page_rank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = DAMPING,
    tolerance: float = 9e-4,
) -> DataFrame:
    """Compute each ``node``'s weighted PageRank ``score`` with uniform teleportation.

    The walk follows edges in proportion to their weight and always teleports from a dangling node. Scores
    are proportional to the solution of ``x = inflow + damping * flow(x)`` with the same inflow at every
    node. Iteration stops once the inflows implied by the current values agree within the relative
    ``tolerance``, which bounds the relative error of each score and not just of their sum.
    """
    is_self_loop = col("source") == col("target")
    weight = col("weight")
    value = col("value")
    # A self-loop only scales its node's value. Folding that factor into the other edge weights removes the
    # slowest-converging part of the iteration; the node's own score is scaled at the end.
    adjusted_weight = when(is_self_loop, weight * (1 - damping)).otherwise(weight)
    totals = with_group_aggregate(
        edges, "escaping", F.sum, adjusted_weight, by="source", spread="target"
    )
    transition_weight = damping * weight / col("escaping")
    links = materialize(
        totals.select("source", "target", transition_weight.alias("weight")), "links"
    )
    graph = _PropagationGraph(
        nodes.withColumn("value", lit(1.0)), links.filter(~is_self_loop)
    )

    values = graph.start.withColumn("value", value / (1 - damping))
    inflow = 1 + value - col("next")
    while True:
        values = graph.move(values, MOVES_PER_PASS - 1)
        next_values = graph.move(values).select("node", value.alias("next"))
        values = materialize(values.join(next_values, "node"), "ranks")
        min_inflow, mean_inflow, max_inflow = values.agg(
            F.min(inflow), avg(inflow), F.max(inflow)
        ).first()
        if mean_inflow is None or max_inflow - min_inflow <= tolerance * min_inflow:
            break
        # Rescaling to a mean inflow of 1 corrects the total immediately; iteration alone would converge slowly.
        values = values.withColumn("value", 1 + (col("next") - 1) / mean_inflow)

    self_loops = links.filter(is_self_loop).select(
        col("source").alias("node"), "weight"
    )
    score = value * (1 + coalesce(weight, lit(0)))
    scores = values.join(self_loops, "node", "left").select(
        "node", score.alias("score")
    )
    return scores.withColumn(
        "score", col("score") / scores.agg(F.sum("score")).scalar()
    )


def reach_probability(goals: DataFrame, edges: DataFrame, moves: int) -> DataFrame:
    """Return each ``node``'s probability (``value``) of reaching a goal within ``moves`` steps of a weighted walk.

    Nodes that cannot reach a goal within that many steps are omitted.
    """
    reversed_edges = edges.select(
        col("target").alias("source"), col("source").alias("target"), "weight"
    )
    non_goal_edges = reversed_edges.join(
        goals.select(col("node").alias("target")), "target", "left_anti"
    )
    graph = _PropagationGraph(
        goals.select("node", lit(1.0).alias("value")), non_goal_edges
    )
    values = graph.start
    while moves > MOVES_PER_PASS:
        values = materialize(graph.move(values, MOVES_PER_PASS), "reach")
        moves = moves - MOVES_PER_PASS
    return graph.move(values, moves).select("node", "value").dropna()
