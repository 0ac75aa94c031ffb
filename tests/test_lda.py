"""Tests that the batched LDA implementation matches MLlib at a much lower cost per post."""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import CountVectorizer
from pyspark.sql.functions import col

from streamlens.models.lda import fit_topics, with_topic_distribution
from streamlens.models.topics import LEARNING_DECAY, WORD_PRIOR, discover_topics
from streamlens.session import scoped_settings
from streamlens.sources.scratch import materialize
from streamlens.sources.tables import read_table
from tests.tables import post_rows, write_tables
from tests.test_skew import collect_task_metrics


def test_topic_distributions_match_mllib(spark):
    rng = np.random.default_rng(5)
    # Give each term a distinct frequency because MLlib breaks ties nondeterministically.
    term_ids = rng.permutation(np.repeat(np.arange(50), np.arange(50)))
    doc_term_ids = [
        part.tolist()
        for part in np.split(term_ids, np.sort(rng.integers(0, len(term_ids), 300)))
    ]
    documents_df = materialize(
        spark.createDataFrame(
            enumerate(doc_term_ids), "id int, slots array<int>"
        ).coalesce(3),
        "slots",
    )
    tokens_df = documents_df.withColumn("names", col("slots").cast("array<string>"))
    features_df = (
        CountVectorizer(inputCol="names", outputCol="features")
        .fit(tokens_df)
        .transform(tokens_df)
    )
    mllib_lda = LDA(
        k=6,
        maxIter=4,
        subsamplingRate=1.0,
        learningOffset=1.0,
        optimizeDocConcentration=False,
        seed=7,
    )
    mllib_lda.setLearningDecay(LEARNING_DECAY).setTopicConcentration(WORD_PRIOR)
    expected = sorted(mllib_lda.fit(features_df).transform(features_df).collect())

    with scoped_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        model = fit_topics(
            documents_df,
            6,
            64,
            passes=4,
            word_prior=WORD_PRIOR,
            decay=LEARNING_DECAY,
            seed=7,
        )
        distributions = [
            row.mix
            for row in sorted(with_topic_distribution(documents_df, model).collect())
        ]
    np.testing.assert_allclose(
        distributions,
        [row.topicDistribution.toArray() for row in expected],
        rtol=0,
        atol=1e-7,
    )


def test_training_passes_add_little_jvm_cpu_time(spark, tmp_path):
    rng, num_posts = np.random.default_rng(6), 40_000
    texts = [
        (0, " ".join(f"garden{word}" for word in words))
        for words in rng.integers(0, 500, (num_posts, 4))
    ]
    folder = write_tables(tmp_path, posts=post_rows(texts))
    posts_df, stop_words_df = (
        read_table(spark, folder, name) for name in ("posts", "stop_words")
    )

    def measure_cpu_time(passes: int) -> int:
        with scoped_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
            tasks = collect_task_metrics(
                spark, lambda: discover_topics(posts_df, stop_words_df, passes=passes)
            )
        return sum(task["Executor CPU Time"] for task in tasks)

    baseline_cpu_time = measure_cpu_time(0)
    assert measure_cpu_time(6) < 2 * baseline_cpu_time
