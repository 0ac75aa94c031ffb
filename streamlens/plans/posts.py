"""Reports on stored posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from streamlens.functions.text import language
from streamlens.operators import hashtags, posts, ranking, sketches
from streamlens.operators.windows import sliding_count
from streamlens.sources.tables import read_table

# Slide interval for post rankings, in seconds.
TREND_SLIDE = 10


def post_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokenize all posts, including redeliveries, and classify each token as a hashtag, long word or short word."""
    return posts.tokenize(read_table(spark, folder, "posts")).select(
        "post_id", "token_no", "token", "units", "kind"
    )


def post_length_history(spark: SparkSession, folder: str) -> DataFrame:
    """Compute per-second and cumulative post counts and maximum lengths in batch mode."""
    return posts.running_lengths(read_table(spark, folder, "posts"))


def post_quota_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return the posts a capture job would save: complete one-second batches until the total exceeds 1,000."""
    return posts.limit_to_quota(read_table(spark, folder, "posts")).select(
        "tick", "post_id", "text", "total_posts"
    )


def top_hashtags(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten hashtags over a five-minute window that slides every ten seconds."""
    return ranking.sliding_top_k(
        posts.explode_hashtags(read_table(spark, folder, "posts")),
        "hashtag",
        slide=TREND_SLIDE,
    )


def top_words(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten long words, without normalization, over a five-minute window that slides every ten seconds."""
    return ranking.sliding_top_k(
        posts.explode_long_words(read_table(spark, folder, "posts")),
        "word",
        slide=TREND_SLIDE,
    )


def top_words_without_stop_words(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten lowercased words per window after removing the stop words of all languages."""
    words_df = posts.explode_content_words(
        read_table(spark, folder, "posts"), read_table(spark, folder, "stop_words")
    )
    return ranking.sliding_top_k(words_df, "word", slide=TREND_SLIDE)


def trending_by_language(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top hashtags and long words per language, with their share of that language's occurrences."""
    terms_df = posts.explode_terms(
        read_table(spark, folder, "posts").withColumn("lang", language(col("lang")))
    )
    ranked_df = ranking.sliding_shares(
        terms_df, "token", by=["lang", "kind"], slide=TREND_SLIDE
    )
    return ranked_df.select("lang", "tick", "kind", "rank", "token", "n", "share")


def hashtag_full_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all hashtags in every five-minute window."""
    counts_df = sliding_count(
        posts.explode_hashtags(read_table(spark, folder, "posts")),
        ["hashtag"],
        slide=TREND_SLIDE,
    )
    return ranking.full_ranking(counts_df, ["tick"], "hashtag")


def hashtag_top_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Report when each hashtag entered and left the top ten, and the best rank it reached."""
    return hashtags.top_k_streaks(top_hashtags(spark, folder), "hashtag", TREND_SLIDE)


def hashtag_surges(spark: SparkSession, folder: str) -> DataFrame:
    """For each minute, return the ten hashtags whose usage grew most relative to the previous five minutes."""
    return hashtags.trending_hashtags(read_table(spark, folder, "posts"))


def hashtag_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return co-occurring hashtag pairs, with the Jaccard similarity of their post sets as ``overlap``."""
    pairs_df = hashtags.co_occurrence(read_table(spark, folder, "posts"))
    return pairs_df.withColumn("overlap", col("together") / col("either")).drop(
        "either"
    )


def hashtag_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group frequently co-occurring hashtags into connected components."""
    return hashtags.groups(read_table(spark, folder, "posts"))


def hashtag_context_words(spark: SparkSession, folder: str) -> DataFrame:
    """Return each hashtag's top ten co-occurring long words by post count."""
    return hashtags.context_words(read_table(spark, folder, "posts"))


def approx_hashtag_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct authors per hashtag, to distinguish broad trends from a few high-volume accounts."""
    return sketches.hashtag_reach(read_table(spark, folder, "posts"))


def approx_heavy_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Find hourly heavy hitters among hashtags and long words without counting the full vocabulary."""
    return sketches.find_frequent_terms(
        posts.explode_terms(read_table(spark, folder, "posts"))
    )


def reply_threads(spark: SparkSession, folder: str) -> DataFrame:
    """Return each post's thread root, reply depth and thread size."""
    return posts.threads(read_table(spark, folder, "posts"))
