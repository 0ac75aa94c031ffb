"""Post tokenization, length statistics, deduplication and reply threads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    lower,
    min_by,
    posexplode,
    struct,
    when,
)

from streamlens.functions.text import (
    is_hashtag,
    is_long_word,
    token_kind,
    tokens,
    utf16_length,
)
from streamlens.functions.ticks import next_tick
from streamlens.operators.graphs import find_roots
from streamlens.operators.skew import with_group_aggregate
from streamlens.sources.scratch import materialize

# Capturing stops after the batch that takes the number of saved posts above this.
CAPTURE_QUOTA = 1000


def filter_posts_with_text(posts: DataFrame) -> DataFrame:
    """Return posts with non-null text, including empty strings."""
    return posts.filter(col("text").isNotNull())


def tokenize(posts: DataFrame) -> DataFrame:
    """Return one row per ``token``, with its 1-based ``token_no``, UTF-16 length (``units``) and ``kind``."""
    token = col("token")
    exploded = posts.select(
        "*", posexplode(tokens(col("text"))).alias("token_no", "token")
    )
    return exploded.withColumns(
        {
            "token_no": col("token_no") + 1,
            "units": utf16_length(token),
            "kind": token_kind(token),
        }
    )


def explode_terms(posts: DataFrame) -> DataFrame:
    """Return one row per occurrence of a hashtag or long word, with the ``token`` and its ``kind``."""
    token = col("token")
    exploded = posts.withColumn("token", explode(tokens(col("text"))))
    kind = when(is_hashtag(token), "hashtag").otherwise("word")
    return exploded.filter(is_hashtag(token) | is_long_word(token)).withColumn(
        "kind", kind
    )


def explode_hashtags(posts: DataFrame) -> DataFrame:
    """Return one row per occurrence of a ``hashtag``."""
    exploded = posts.filter(col("text").contains("#")).withColumn(
        "hashtag", explode(tokens(col("text")))
    )
    return exploded.filter(is_hashtag(col("hashtag")))


def explode_long_words(posts: DataFrame) -> DataFrame:
    """Return one row per occurrence of a long ``word``."""
    return posts.withColumn("word", explode(tokens(col("text")))).filter(
        is_long_word(col("word"))
    )


def explode_content_words(posts: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Return one row per occurrence of a lowercased long ``word``, excluding stop words of any language."""
    lowercased = explode_long_words(posts).withColumn("word", lower("word"))
    return lowercased.join(
        stop_words.select(lower("word").alias("word")), "word", "left_anti"
    )


def deduplicate_posts(posts: DataFrame, **columns: Column) -> DataFrame:
    """Deduplicate by ``post_id``, keeping ``arrival_ts`` and the given columns from the earliest record.

    The columns are evaluated before the shuffle, so text that is only used to derive them is not shuffled.
    """
    delivery = struct(
        "arrival_ts", *[value.alias(name) for name, value in columns.items()]
    )
    grouped = posts.select("post_id", "arrival_ts", delivery.alias("delivery")).groupBy(
        "post_id"
    )
    return grouped.agg(min_by("delivery", "arrival_ts").alias("delivery")).select(
        "post_id", "delivery.*"
    )


def length_aggregates() -> list[Column]:
    """Return the ``batch_posts``, ``batch_units`` and ``batch_max`` aggregates over column ``units``."""
    return [
        count("units").alias("batch_posts"),
        F.sum("units").alias("batch_units"),
        F.max("units").cast("bigint").alias("batch_max"),
    ]


def with_utf16_length(posts: DataFrame) -> DataFrame:
    """Add ``units``, the text length in UTF-16 code units."""
    return posts.withColumn("units", utf16_length(col("text")))


def running_lengths(posts: DataFrame, batch_seconds: int = 1) -> DataFrame:
    """Return the post count and maximum length of each non-empty batch, along with their running values.

    The running aggregates process one row per batch, regardless of the number of posts.
    """
    batches = (
        with_utf16_length(filter_posts_with_text(posts))
        .groupBy(next_tick("arrival_ts", batch_seconds).alias("tick"))
        .agg(*length_aggregates())
    )
    running_window = Window.orderBy("tick")
    return batches.select(
        "tick",
        "batch_posts",
        "batch_max",
        F.sum("batch_posts").over(running_window).alias("total_posts"),
        F.max("batch_max").over(running_window).alias("max_length"),
    )


def batches_within_quota(
    counts: DataFrame, quota: int = CAPTURE_QUOTA, saved_count: int = 0
) -> DataFrame:
    """Given ``n`` posts per ``tick``, return the batches that start within the quota, with running ``total_posts``.

    The batch that exceeds the quota is included in full. Reaching the quota exactly does not stop the capture.
    """
    totals = counts.withColumn(
        "total_posts", F.sum("n").over(Window.orderBy("tick")) + saved_count
    )
    return totals.filter(col("total_posts") - col("n") <= quota).drop("n")


def limit_to_quota(
    posts: DataFrame, quota: int = CAPTURE_QUOTA, batch_seconds: int = 1
) -> DataFrame:
    """Return the posts of all batches up to and including the first one that exceeds the quota."""
    batched = filter_posts_with_text(posts).withColumn(
        "tick", next_tick("arrival_ts", batch_seconds)
    )
    accepted_batches = batches_within_quota(
        batched.groupBy("tick").agg(count("*").alias("n")), quota
    )
    return batched.join(materialize(accepted_batches, "quota"), "tick")


def threads(posts: DataFrame) -> DataFrame:
    """Return each post's thread ``root_id``, ``depth`` and thread size. These are null for replies in a cycle."""
    replies = deduplicate_posts(posts, parent=col("reply_to_id")).select(
        col("post_id").alias("node"), "parent"
    )
    post_roots = find_roots(replies).select(
        col("node").alias("post_id"), col("root").alias("root_id"), "depth"
    )
    with_sizes = with_group_aggregate(
        post_roots.dropna(),
        "thread_posts",
        F.sum,
        lit(1),
        by="root_id",
        spread="post_id",
    )
    all_posts = with_sizes.unionByName(
        post_roots.filter(col("root_id").isNull()), allowMissingColumns=True
    )
    return all_posts.select(
        "post_id", "root_id", col("depth").cast("int"), "thread_posts"
    )
