"""Predict which pages to prefetch after each page."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, desc, explode, lit

from streamlens.operators.ranking import ranked_lists
from streamlens.sources.scratch import materialize


def predict_next_urls(
    training_steps: DataFrame, k: int = 3, pseudocount: float = 5.0
) -> DataFrame:
    """Return each source ``url`` with its transition count (``train_steps``) and its ``k`` most likely next URLs.

    Uses a first-order Markov chain, smoothed by distributing ``pseudocount`` transitions over the top ``k``
    destinations. Pages with little training data therefore fall back to globally popular URLs.
    """
    transitions = training_steps.filter(col("from_url").isNotNull()).withColumnRenamed(
        "from_url", "url"
    )
    transition_counts = materialize(
        transitions.groupBy("url", "to_url").agg(F.sum("n").alias("n")),
        "training-steps",
    )
    destination_counts = transition_counts.groupBy("to_url").agg(F.sum("n").alias("n"))
    total = transition_counts.agg(F.sum("n")).first()[0]
    top_urls = destination_counts.orderBy(desc("n"), "to_url").take(k)

    source_counts = transition_counts.groupBy("url").agg(
        F.sum("n").alias("train_steps")
    )
    prior = create_map(
        *[
            lit(value)
            for row in top_urls
            for value in (row.to_url, pseudocount * row.n / total)
        ]
    )
    prior_counts = source_counts.select(
        "url", explode(prior.cast("map<string, double>")).alias("to_url", "n")
    )
    smoothed_counts = (
        transition_counts.unionByName(prior_counts)
        .groupBy("url", "to_url")
        .agg(F.sum("n").alias("n"))
    )
    return source_counts.join(
        ranked_lists(smoothed_counts, "url", "to_url", k, "predictions"), "url"
    )
