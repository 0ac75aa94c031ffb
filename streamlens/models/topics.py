"""Topic modelling of posts with latent Dirichlet allocation (LDA)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    array_repeat,
    broadcast,
    col,
    collect_list,
    explode,
    explode_outer,
    lit,
    lower,
    pmod,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
)

from streamlens.functions.text import is_long_word, normalized_words
from streamlens.models.lda import fit_topics, with_topic_distribution
from streamlens.operators.posts import deduplicate_posts
from streamlens.operators.ranking import ranked_lists
from streamlens.operators.skew import broadcast_or_salted_join
from streamlens.sources.scratch import materialize

# Posts are short, so with a weaker prior a rare word gets stuck in the topic it was first assigned to.
WORD_PRIOR = 0.5
# Full-batch passes have no sampling noise to average out, so each update can almost replace the previous estimate.
LEARNING_DECAY = 0.01
LABEL_WORDS = 5


def post_vocabulary(posts: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Return the distinct long ``words`` of each post with non-null text, excluding stop words."""
    unique_posts = deduplicate_posts(
        posts, words=F.filter(normalized_words(col("text")), is_long_word)
    )
    tokens = unique_posts.filter(col("words").isNotNull()).select(
        "post_id", explode_outer("words").alias("word")
    )
    stop_word_flags = stop_words.select(
        lower("word").alias("word"), lit(True).alias("common")
    ).distinct()
    non_stop_word = when(col("common").isNull(), col("word"))
    flagged_tokens = broadcast_or_salted_join(
        tokens, stop_word_flags, by="word", spread="post_id"
    )
    return flagged_tokens.groupBy("post_id").agg(
        sort_array(collect_list(non_stop_word)).alias("words")
    )


def _distinctive_words(post_topics: DataFrame) -> DataFrame:
    """Return each topic's top words, favouring those that are frequent in its posts and rare in other topics."""
    counts = (
        post_topics.select("topic", explode("words").alias("word"))
        .groupBy("topic", "word")
        .count()
    )
    relevance = col("count") ** 2 / F.sum("count").over(Window.partitionBy("word"))
    return ranked_lists(
        counts.withColumn("n", relevance), "topic", "word", LABEL_WORDS, "topic_words"
    )


def discover_topics(
    posts: DataFrame,
    stop_words: DataFrame,
    k: int = 24,
    features: int = 1 << 16,
    passes: int = 12,
    seed: int = 1,
) -> DataFrame:
    """Fit ``k`` topics and return each post's distribution (``mix``), top ``topic``, ``weight`` and ``topic_words``.

    There is no minimum word frequency: words are hashed into ``features`` buckets, which fixes the model size. Each of
    the ``passes`` draws from the full corpus, whatever its size. Posts with no words get a null topic and uniform mix.
    """
    n_partitions = int(posts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    documents = materialize(
        post_vocabulary(posts, stop_words).repartition(n_partitions, "post_id"),
        "post-vocabulary",
    )
    if documents.filter(size("words") > 0).isEmpty():
        distributions = documents.withColumn("mix", array_repeat(lit(0.0), k))
    else:
        feature_indices = transform(
            "words", lambda word: pmod(xxhash64(word), lit(features)).cast("int")
        )
        hashed = documents.withColumn("slots", feature_indices)
        model = fit_topics(
            hashed,
            k,
            features,
            passes=passes,
            word_prior=WORD_PRIOR,
            decay=LEARNING_DECAY,
            seed=seed,
        )
        distributions = with_topic_distribution(hashed, model)

    weight = array_max("mix")
    post_topics = materialize(
        distributions.select("post_id", "words", "mix"), "post-mixes"
    ).withColumns(
        {
            "topic": when(weight > 0, array_position("mix", weight) - 1).cast("int"),
            "weight": when(weight > 0, weight),
            "mix": when(weight > 0, col("mix")).otherwise(array_repeat(lit(1 / k), k)),
        }
    )
    # The labels have one row per topic, so they are safe to broadcast.
    labelled = post_topics.join(
        broadcast(_distinctive_words(post_topics)), "topic", "left"
    )
    return labelled.select("post_id", "topic", "weight", "topic_words", "mix")
