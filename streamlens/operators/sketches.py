"""Approximate aggregations using mergeable, bounded-size sketches, for data too large to count exactly."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
)

from streamlens.functions.ticks import floor_to, micros_between
from streamlens.operators.hashtags import tagged_posts
from streamlens.operators.traffic import explode_scopes, with_hour

# 2^13 registers: at most 8 kB per sketch and a standard error of about 1.2%.
HLL_LG_CONFIG_K = 13


def distinct_sketch(values: Column | str) -> Column:
    """Aggregate the non-null values into a HyperLogLog sketch."""
    return hll_sketch_agg(values, HLL_LG_CONFIG_K)


def distinct_estimate(sketches: Column | str) -> Column:
    """Merge HyperLogLog sketches and estimate the distinct count of their union."""
    return hll_sketch_estimate(hll_union_agg(sketches))


def hourly_visitor_summaries(lines: DataFrame) -> DataFrame:
    """Build one ``sketch`` of IP addresses per site and arrival hour."""
    return (
        with_hour(lines)
        .groupBy("site", "hour_start")
        .agg(distinct_sketch("ip").alias("sketch"))
    )


def combine_visitor_summaries(summaries: DataFrame, sites: DataFrame) -> DataFrame:
    """Estimate distinct visitors per site, per tenant and overall by merging the hourly sketches."""
    scoped = explode_scopes(summaries, sites).groupBy("scope", "name")
    return scoped.agg(
        count("*").alias("summaries"), distinct_estimate("sketch").alias("visitors")
    )


def hashtag_reach(posts: DataFrame) -> DataFrame:
    """Return each hashtag's exact number of ``posts`` and approximate number of distinct ``authors``."""
    post_hashtags = tagged_posts(posts, author_id=col("author_id")).withColumn(
        "hashtag", explode("tags")
    )
    authors = hll_sketch_estimate(distinct_sketch("author_id"))
    return post_hashtags.groupBy("hashtag").agg(
        count("*").alias("posts"), authors.alias("authors")
    )


def find_frequent_terms(
    terms: DataFrame, min_share: float = 0.005, max_error: float = 0.0005
) -> DataFrame:
    """Find every token with at least ``min_share`` of all occurrences, per arrival hour and kind.

    Uses a frequent-items sketch in a single pass, so the vocabulary is never shuffled. Counts are off by at most
    ``max_error`` times the total, and no token rarer than ``min_share - 2 * max_error`` is reported.
    """
    threshold = min_share - max_error
    # Sketch error is at most 3.5 * total / num_counters, and fewer than 1 / (threshold - max_error) tokens qualify.
    num_counters = math.ceil(3.5 / max_error)
    max_candidates = math.ceil(1 / (threshold - max_error))
    frequent = call_function(
        "approx_top_k", col("token"), lit(max_candidates), lit(num_counters)
    )
    groups = (
        with_hour(terms)
        .groupBy("hour_start", "kind")
        .agg(frequent.alias("frequent"), count("*").alias("total"))
    )
    estimates = groups.select(
        "hour_start", "kind", inline("frequent").alias("token", "n"), "total"
    )
    return estimates.filter(col("n") >= threshold * col("total"))


def estimate_delay_quantiles(lines: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate delay quantiles in milliseconds per site and arrival hour, with rank error up to ``1 / accuracy``."""
    floored_delay_micros = floor_to(micros_between("event_ts", "arrival_ts"), 1000)
    delays = with_hour(lines).withColumn(
        "delay", call_function("div", floored_delay_micros, lit(1000))
    )
    percentiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    summary = delays.groupBy("site", "hour_start").agg(
        count("*").alias("n"),
        percentile_approx("delay", list(percentiles.values()), accuracy).alias(
            "quantiles"
        ),
    )
    quantiles = [
        col("quantiles")[index].alias(name) for index, name in enumerate(percentiles)
    ]
    return summary.select("site", "hour_start", "n", *quantiles)
