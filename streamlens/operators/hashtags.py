"""Hashtag trends, ranking streaks, co-occurrence and clustering."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    lit,
    posexplode,
    sort_array,
    stack,
    when,
)

from streamlens.functions.text import distinct_hashtags, distinct_long_words
from streamlens.operators.graphs import connected_components
from streamlens.operators.posts import deduplicate_posts
from streamlens.operators.ranking import TOP_K, top_k
from streamlens.operators.skew import broadcast_or_salted_join
from streamlens.operators.windows import (
    WINDOW_SECONDS,
    merge_adjacent_spans,
    sliding_count,
    sum_aggregates,
)
from streamlens.sources.scratch import materialize


def tagged_posts(posts: DataFrame, **columns: Column) -> DataFrame:
    """Return deduplicated posts that contain a hashtag, with their sorted distinct ``tags`` and the given columns."""
    return deduplicate_posts(
        posts, tags=distinct_hashtags(col("text")), **columns
    ).filter(F.size("tags") > 0)


def trending_hashtags(
    posts: DataFrame, size: int = WINDOW_SECONDS, slide: int = 60, k: int = TOP_K
) -> DataFrame:
    """Return the top ``k`` hashtags per tick by growth in post count over the preceding window."""
    post_tags = tagged_posts(posts).withColumn("hashtag", explode("tags"))
    tick = col("tick")
    n = col("n")
    zero = lit(0).cast("bigint")
    stacked = sliding_count(post_tags, ["hashtag"], size, slide).select(
        "hashtag",
        stack(lit(2), tick, n, zero, tick + size, zero, n).alias(
            "tick", "n", "previous"
        ),
    )
    growth = (
        stacked.groupBy("tick", "hashtag")
        .agg(*sum_aggregates(["n", "previous"]))
        .withColumn("growth", n - col("previous"))
    )
    ranked = top_k(
        growth.filter(col("growth") > 0), ["tick"], ["hashtag"], k, score="growth"
    )
    return ranked.select("tick", "rank", "hashtag", "n", "previous")


def top_k_streaks(ranking: DataFrame, key: str, slide: int) -> DataFrame:
    """Merge each key's consecutive ticks in a top-k ranking into streaks, with their best rank and peak count."""
    spans = ranking.withColumns({"first_tick": col("tick"), "last_tick": col("tick")})
    return merge_adjacent_spans(
        spans,
        [key],
        slide,
        F.min("rank").alias("best_rank"),
        F.max("n").alias("peak_n"),
    )


def co_occurrence(posts: DataFrame, min_together: int = 1) -> DataFrame:
    """For each co-occurring hashtag pair, count the posts containing both tags (``together``) and ``either`` tag.

    Pairs are generated within each post, which avoids a self-join, and each distinct tag set is exploded
    only once. Tags used in fewer than ``min_together`` posts are pruned before pairing.
    """
    set_aggregates = [count("*").alias("posts"), F.min("post_id").alias("set_id")]
    tag_sets = materialize(
        tagged_posts(posts).groupBy("tags").agg(*set_aggregates), "tag-sets"
    )
    members = tag_sets.select("set_id", "posts", explode("tags").alias("hashtag"))
    tag_counts = members.groupBy("hashtag").agg(F.sum("posts").alias("uses"))
    frequent_tags = materialize(
        tag_counts.filter(col("uses") >= min_together), "tag-uses"
    )
    if min_together > 1:
        pruned = (
            broadcast_or_salted_join(
                members, frequent_tags, by="hashtag", spread="set_id"
            )
            .dropna()
            .groupBy("set_id", "posts")
        )
        tag_sets = pruned.agg(sort_array(collect_list("hashtag")).alias("tags"))

    exploded = tag_sets.select(
        "tags", "posts", posexplode("tags").alias("place", "hashtag_a")
    )
    later_tags = F.slice("tags", col("place") + 2, F.size("tags"))
    pairs = exploded.select(
        "hashtag_a", explode(later_tags).alias("hashtag_b"), "posts"
    )
    pair_counts = pairs.groupBy("hashtag_a", "hashtag_b").agg(
        F.sum("posts").alias("together")
    )
    union_count = col("uses_a") + col("uses_b") - col("together")
    pair_counts = pair_counts.filter(col("together") >= min_together)
    for side, other in ("ab", "ba"):
        tag_counts = frequent_tags.toDF(f"hashtag_{side}", f"uses_{side}")
        pair_counts = broadcast_or_salted_join(
            pair_counts, tag_counts, by=f"hashtag_{side}", spread=f"hashtag_{other}"
        )
    return pair_counts.select(
        "hashtag_a", "hashtag_b", "together", union_count.alias("either")
    )


def groups(
    posts: DataFrame, min_together: int = 2, min_overlap_percent: int = 5
) -> DataFrame:
    """Cluster hashtags into connected components of the pairs that meet the count and Jaccard thresholds."""
    pairs = co_occurrence(posts, min_together)
    edges = pairs.filter(100 * col("together") >= min_overlap_percent * col("either"))
    return connected_components(edges, "hashtag_a", "hashtag_b").toDF(
        "hashtag", "group_name", "group_size"
    )


def context_words(posts: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return the ``k`` long words that co-occur with each hashtag in the most posts."""
    text = col("text")
    tagged = tagged_posts(
        posts, words=when(text.contains("#"), distinct_long_words(text))
    )
    tag_word_pairs = tagged.withColumn("hashtag", explode("tags")).withColumn(
        "word", explode("words")
    )
    counts = tag_word_pairs.groupBy("hashtag", "word").agg(count("*").alias("n"))
    return top_k(counts, ["hashtag"], ["word"], k).select(
        "hashtag", "rank", "word", "n"
    )
