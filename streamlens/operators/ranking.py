"""Exact rankings by count. Ties are broken by key in ascending code-point order."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    explode,
    greatest,
    least,
    lit,
    row_number,
    sequence,
    sort_array,
    struct,
    substring,
)

from streamlens.functions.ticks import floor_to
from streamlens.operators.skew import deterministic_salt
from streamlens.operators.windows import (
    MAX_DIRECT_TICKS,
    WINDOW_SECONDS,
    clip_spans,
    pane_counts,
    explode_spans,
    ticks_per_pane,
    window_spans,
    window_sums,
)

TOP_K = 10
# Blocks with more ticks than this benefit from a second, finer-grained pruning pass.
REFINE_ABOVE_TICKS = 60
THRESHOLD_SALT_BUCKETS = 16


def top_k(
    counts: DataFrame,
    by: Sequence[str],
    keys: Sequence[str],
    k: int = TOP_K,
    score: str = "n",
) -> DataFrame:
    """Return the top ``k`` rows of each group by ``score``, with their ``rank``.

    Spark limits each group to ``k`` rows before the shuffle, so no single task receives all of a large group.
    """
    rank_window = Window.partitionBy(*by).orderBy(desc(score), *keys)
    return counts.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= k
    )


def ranked_lists(
    counts: DataFrame, by: str, key: str, k: int, output_col: str
) -> DataFrame:
    """Return one row per group, with its top ``k`` keys by ``n`` in the array column ``output_col``."""
    sorted_entries = sort_array(collect_list(struct("rank", key)))
    return (
        top_k(counts, [by], [key], k)
        .groupBy(by)
        .agg(sorted_entries[key].alias(output_col))
    )


def full_ranking(
    counts: DataFrame, by: Sequence[str], key: str, prefix_length: int = 2
) -> DataFrame:
    """Rank every row of each group by ``n``, without sorting a whole group in one task.

    Rows are bucketed by count and key prefix, which preserves the ranking order. Each bucket is
    numbered independently, then offset by the total size of the preceding buckets.
    """
    bucket_cols = [*by, "n", "initials"]
    bucketed = counts.withColumn("initials", substring(key, 1, prefix_length))
    running_window = Window.partitionBy(*by).orderBy(desc("n"), "initials")
    bucket_sizes = bucketed.groupBy(*bucket_cols).count()
    offsets = bucket_sizes.select(
        *bucket_cols,
        (F.sum("count").over(running_window) - col("count")).alias("offset"),
    )
    rank = col("offset") + row_number().over(
        Window.partitionBy(*bucket_cols).orderBy(key)
    )
    return bucketed.join(offsets, bucket_cols).select(
        *counts.columns, rank.cast("int").alias("rank")
    )


def rank_panes(
    panes: DataFrame,
    key: str,
    *,
    by: Sequence[str] = (),
    size: int = WINDOW_SECONDS,
    slide: int = 1,
    k: int = TOP_K,
    ticks: range | None = None,
) -> DataFrame:
    """Compute the top ``k`` keys from pane counts for every non-empty window, or only for those at ``ticks``.

    The long tail is pruned while still represented as spans, so only top-k candidates are exploded
    to one row per tick. Pruning does not change the result: see :func:`_prune_outranked_spans`.
    """
    fan_out = ticks_per_pane(size, slide, ticks)
    if fan_out <= MAX_DIRECT_TICKS:
        counts = window_sums(panes, [*by, key], ["n"], size, slide, ticks)
    else:
        spans = window_spans(panes, [*by, key], ["n"], size, slide)
        spans = clip_spans(
            _prune_outranked_spans(spans, by, key, size, slide, k), ticks
        )
        if fan_out > REFINE_ABOVE_TICKS:
            # Next to a gap in the data, no key covers a full block, but many cover a shorter one.
            width = slide * math.isqrt(size // slide)
            # Both sides of the second pruning join reuse this shuffle instead of recomputing the first pass.
            split_spans = _split_into_blocks(spans, width, slide).repartition(
                *by, key, "block"
            )
            spans = _prune_outranked_spans(split_spans, by, key, width, slide, k)
        counts = explode_spans(spans, slide)
    return top_k(counts, ["tick", *by], [key], k).select("tick", *by, "rank", key, "n")


def sliding_top_k(
    df: DataFrame,
    key: str,
    *,
    by: Sequence[str] = (),
    size: int = WINDOW_SECONDS,
    slide: int = 1,
    k: int = TOP_K,
    ts: str = "arrival_ts",
) -> DataFrame:
    """Return the ``k`` most frequent ``key`` values per window as ``tick``, ``by``, ``rank``, the key and ``n``."""
    return rank_panes(
        pane_counts(df, [*by, key], slide, ts), key, by=by, size=size, slide=slide, k=k
    )


def sliding_shares(
    df: DataFrame,
    key: str,
    *,
    by: Sequence[str] = (),
    size: int = WINDOW_SECONDS,
    slide: int = 1,
    k: int = TOP_K,
) -> DataFrame:
    """Return the result of :func:`sliding_top_k` with each key's ``share`` of its group's rows in the window."""
    panes = pane_counts(df, [*by, key], slide)
    totals = window_sums(
        panes.groupBy(*by, "pane").agg(F.sum("n").alias("total")),
        by,
        ["total"],
        size,
        slide,
    )
    ranked = rank_panes(panes, key, by=by, size=size, slide=slide, k=k).join(
        totals, ["tick", *by]
    )
    return ranked.withColumn("share", col("n") / col("total")).drop("total")


def _split_into_blocks(spans: DataFrame, width: int, slide: int) -> DataFrame:
    blocks = sequence(floor_to(col("first_tick"), width), col("last_tick"), lit(width))
    return spans.withColumn("block", explode(blocks)).withColumns(
        {
            "first_tick": greatest("first_tick", "block"),
            "last_tick": least("last_tick", col("block") + (width - slide)),
        }
    )


def _prune_outranked_spans(
    spans: DataFrame, by: Sequence[str], key: str, width: int, slide: int, k: int
) -> DataFrame:
    """Drop spans that are outranked by ``k`` other keys at every tick of their block.

    Keys present throughout a block are ranked by their minimum count in it. The ``k``-th sets the threshold,
    and no span below it can be in the top ``k`` at any tick. Blocks without a threshold keep all their spans.
    """
    covered = F.sum(col("last_tick") - col("first_tick") + slide)
    min_counts = spans.groupBy(*by, key, "block").agg(
        F.min("n").alias("n"), covered.alias("covered")
    )
    top_keys = top_k(
        min_counts.filter(col("covered") == width), [*by, "block"], [key], k
    )
    # The threshold table is small and usually broadcast. Otherwise, salting spreads a hot block across tasks.
    exploded_salt = explode(sequence(lit(0), lit(THRESHOLD_SALT_BUCKETS - 1))).alias(
        "salt"
    )
    thresholds = top_keys.filter(col("rank") == k).select(
        struct(*by, "block", "n", key).alias("bar"), exploded_salt
    )
    threshold, n = col("bar"), col("n")
    below_threshold = (n < threshold["n"]) | (
        (n == threshold["n"]) & (col(key) > threshold[key])
    )
    same_block = [col(name).eqNullSafe(threshold[name]) for name in [*by, "block"]]
    return spans.join(
        thresholds,
        [
            *same_block,
            deterministic_salt(key, THRESHOLD_SALT_BUCKETS) == col("salt"),
            below_threshold,
        ],
        "left_anti",
    )
