"""Suggest hashtags for a post from its words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    inline,
    lit,
    size,
    struct,
)

from streamlens.functions.text import distinct_hashtags, normalized_words
from streamlens.operators.posts import deduplicate_posts
from streamlens.operators.ranking import ranked_lists
from streamlens.operators.skew import broadcast_or_salted_join
from streamlens.sources.scratch import materialize


def mine_association_rules(
    training: DataFrame, pseudocount: int = 5, min_confidence: float = 0.02
) -> DataFrame:
    """Mine ``word`` -> ``hashtag`` association rules, each with a ``weight``, from posts with ``words`` and ``tags``.

    Confidence is the fraction of the word's posts that contain the hashtag, smoothed by adding ``pseudocount`` to the
    denominator. The weight is the squared confidence, so that one predictive word outweighs many generic ones.
    """
    post_words = training.select(explode("words").alias("word"), "tags")
    posts_per_word = materialize(
        post_words.groupBy("word").agg(count("*").alias("posts")), "word-posts"
    )
    pair_counts = (
        post_words.select("word", explode("tags").alias("hashtag"))
        .groupBy("word", "hashtag")
        .count()
    )
    confidence = col("count") / (col("posts") + pseudocount)
    rules = broadcast_or_salted_join(
        pair_counts.filter(col("count") > 1),
        posts_per_word,
        by="word",
        spread="hashtag",
    )
    weight = (confidence * confidence).alias("weight")
    return rules.filter(confidence >= min_confidence).select("word", "hashtag", weight)


def suggest_hashtags(posts: DataFrame, is_new: Column, k: int = 3) -> DataFrame:
    """Return up to ``k`` ``suggestions`` per new post, training on the other posts and ignoring its own hashtags.

    If the rules produce fewer than ``k``, the list is padded with the most frequent hashtags in the training posts.
    """
    text = col("text")
    unique_posts = deduplicate_posts(
        posts, tags=distinct_hashtags(text), words=normalized_words(text)
    )
    unique_posts = materialize(
        unique_posts.filter(col("tags").isNotNull()), "post-words"
    )
    has_tags = size("tags") > 0
    training = unique_posts.filter(~is_new & has_tags)
    new_posts = unique_posts.filter(is_new)

    # The minimum confidence caps each word's rule list at a few dozen times its average number of hashtags per post.
    rules = (
        mine_association_rules(training)
        .groupBy("word")
        .agg(collect_list(struct("hashtag", "weight")).alias("rules"))
    )
    post_words = new_posts.select("post_id", explode("words").alias("word"))
    matched_rules = broadcast_or_salted_join(
        post_words, materialize(rules, "rules"), by="word", spread="post_id"
    ).select("post_id", inline("rules"))
    scores = matched_rules.groupBy("post_id", "hashtag").agg(
        F.round(F.sum("weight"), 12).alias("n")
    )
    tag_counts = (
        training.select(explode("tags").alias("hashtag")).groupBy("hashtag").count()
    )
    top_hashtags = [
        row.hashtag for row in tag_counts.orderBy(desc("count"), "hashtag").take(k)
    ]
    fallback = lit(top_hashtags).cast("array<string>")
    suggestions = F.slice(coalesce(array_union("learned", fallback), fallback), 1, k)
    return new_posts.join(
        ranked_lists(scores, "post_id", "hashtag", k, "learned"), "post_id", "left"
    ).select("post_id", has_tags.alias("tagged"), suggestions.alias("suggestions"))
