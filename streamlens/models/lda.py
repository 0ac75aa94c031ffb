"""Latent Dirichlet allocation for large corpora of short documents, each given as word feature indices (``slots``).

With the same seed and partitioning, this matches MLlib's online ``LDA`` at a subsampling rate of 1. MLlib runs
inference one document at a time, which is mostly overhead for short documents. Here each task vectorizes it over
thousands, and Spark sums the partial counts by slot. Only the fixed-size model passes through the driver.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

# Pickle this module by value, so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A document has converged once the mean absolute change in its topic weights is at most this.
TOLERANCE = 1e-3
INIT_GAMMA_SHAPE = 100.0
# A fitted MLlib model uses its default seed for inference, regardless of the training seed.
MIX_SEED = 1_421_925_485
# This many Arrow batches are coalesced and bucketed by document length, then processed in CPU-cache-sized blocks.
POOLED_BATCHES = 16
BLOCK_WORDS = 16_384


def fit_topics(
    documents: DataFrame,
    k: int,
    num_features: int,
    *,
    passes: int,
    word_prior: float,
    decay: float,
    seed: int,
) -> np.ndarray:
    """Fit ``k`` topics and return the ``num_features`` by ``k`` weight matrix. Requires a non-empty document.

    As in MLlib, each pass samples the whole corpus with replacement, drawing every document once on average.
    """
    spark = documents.sparkSession
    active_slots, counts = _initial_counts(documents, k, num_features, seed)
    seed_rng = spark.sparkContext._jvm.java.util.Random(seed)
    # Skip the first seed, which was used to initialize the counts.
    seed_rng.nextLong()

    def compute_slot_weights() -> np.ndarray:
        weights = np.zeros((num_features, k))
        weights[active_slots] = _exp_digamma(counts) / _exp_digamma(counts.sum(axis=0))
        return weights

    indexed_docs = documents.select(
        monotonically_increasing_id().alias("number"), "slots"
    ).persist()
    try:
        num_partitions, iteration = indexed_docs.rdd.getNumPartitions(), 0
        for _ in range(passes):
            sampled_docs = indexed_docs.sample(True, 1.0, seed_rng.nextLong())
            if sampled_docs.isEmpty():
                continue
            iteration, init_seed = iteration + 1, seed_rng.nextLong()
            initial_gammas = np.array(
                [
                    _initial_topic_weights(spark, k, init_seed + i)
                    for i in range(num_partitions)
                ]
            )
            if (
                expected := _expected_counts(
                    sampled_docs, compute_slot_weights(), initial_gammas
                )[active_slots]
            ).any():
                counts += (1 + iteration) ** -decay * (expected + word_prior - counts)
    finally:
        indexed_docs.unpersist()
    return compute_slot_weights()


def with_topic_distribution(
    documents: DataFrame, slot_weights: np.ndarray
) -> DataFrame:
    """Replace ``slots`` with ``mix``, the document's topic distribution. Empty documents get all zeros."""
    spark = documents.sparkSession
    k = slot_weights.shape[1]
    broadcast = spark.sparkContext.broadcast(slot_weights)
    initial_gamma = _initial_topic_weights(spark, k, MIX_SEED)

    def infer_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _coalesce_batches(batches):
            mixtures = np.zeros((len(table), k))
            for rows, slots in _blocks_by_length(table["slots"]):
                gamma = _infer_topic_weights(broadcast.value[slots], initial_gamma)
                mixtures[rows] = gamma / gamma.sum(axis=1, keepdims=True)
            mix_column = pa.ListArray.from_arrays(
                np.arange(0, mixtures.size + 1, k, dtype=np.int32), mixtures.ravel()
            )
            yield from table.drop_columns("slots").append_column(
                "mix", mix_column
            ).to_batches()

    schema = (
        documents.drop("slots")
        .withColumn("mix", lit(None).cast("array<double>"))
        .schema
    )
    return documents.mapInArrow(infer_partition, schema)


def _initial_counts(
    documents: DataFrame, k: int, num_features: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the active slots and their random initial counts.

    Unused slots are excluded because their prior would dominate the counts of a small corpus.
    """
    terms = documents.select(col("slots").cast("array<string>"))
    vectorizer = CountVectorizer(
        inputCol="slots", outputCol="features", vocabSize=num_features
    ).fit(terms)
    # With zero iterations the model only reads the vector size from its input, so one row is enough.
    untrained = LDA(k=k, maxIter=0, seed=seed).fit(vectorizer.transform(terms.limit(1)))
    return np.array(vectorizer.vocabulary, dtype=np.int64), np.array(
        untrained.topicsMatrix().toArray(), order="C"
    )


def _initial_topic_weights(spark: SparkSession, k: int, seed: int) -> np.ndarray:
    """Sample initial topic weights near 1, using the same random generator as MLlib."""
    sc = spark.sparkContext
    seed_parts = sc._gateway.new_array(sc._jvm.int, 2)
    distributions = sc._jvm.breeze.stats.distributions
    seed_parts[0], seed_parts[1] = np.frombuffer(
        (seed % 2**64).to_bytes(8), ">i4"
    ).tolist()
    rng = distributions.RandBasis(
        sc._jvm.org.apache.commons.math3.random.MersenneTwister(seed_parts)
    )
    samples = distributions.Gamma(INIT_GAMMA_SHAPE, 1 / INIT_GAMMA_SHAPE, rng).sample(k)
    return np.array(samples.mkString(" ").split(), dtype=float)


def _expected_counts(
    documents: DataFrame, slot_weights: np.ndarray, initial_gammas: np.ndarray
) -> np.ndarray:
    """Compute the expected word counts by slot and topic (the E-step).

    Each partition initializes its documents' topic weights from its own row of ``initial_gammas``.
    """
    broadcast = documents.sparkSession.sparkContext.broadcast(
        (slot_weights, initial_gammas)
    )
    shape = slot_weights.shape
    topic_cols = [f"topic_{topic}" for topic in range(shape[1])]

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (weights, partition_gammas), counts = broadcast.value, np.zeros(shape)
        for table in _coalesce_batches(batches):
            _, first_rows, sample_counts = np.unique(
                table["number"].to_numpy(), return_index=True, return_counts=True
            )
            initial_gamma = partition_gammas[table["part"][0].as_py()]
            for rows, slots in _blocks_by_length(table["slots"].take(first_rows)):
                word_weights = weights[slots]
                word_weights *= _exp_digamma(
                    _infer_topic_weights(word_weights, initial_gamma)
                )[:, None]
                word_weights *= sample_counts[rows, None, None] / (
                    word_weights.sum(axis=2, keepdims=True) + 1e-100
                )
                flat_indices = slots[:, :, None].astype(np.int64) * len(
                    topic_cols
                ) + np.arange(len(topic_cols))
                np.add.at(counts.ravel(), flat_indices.ravel(), word_weights.ravel())
        nonzero_slots = np.flatnonzero(counts.any(axis=1))
        yield pa.record_batch(
            [nonzero_slots, *counts[nonzero_slots].T], ["slot", *topic_cols]
        )

    schema = ", ".join(["slot bigint", *[f"{topic} double" for topic in topic_cols]])
    try:
        partial_counts = documents.withColumn("part", spark_partition_id()).mapInArrow(
            count_partition, schema
        )
        slots, *sums = partial_counts.groupBy("slot").sum(*topic_cols).toArrow().columns
    finally:
        broadcast.destroy()
    totals = np.zeros(shape)
    totals[slots.to_numpy()] = np.column_stack([column.to_numpy() for column in sums])
    return totals


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    non_empty = filter(len, batches)
    while group := list(islice(non_empty, POOLED_BATCHES)):
        yield pa.Table.from_batches(group)


def _blocks_by_length(
    documents: pa.ChunkedArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group non-empty documents into blocks of equal length, yielding each block's row indices and slot matrix."""
    slot_lists = documents.combine_chunks()
    slots = slot_lists.flatten().to_numpy()
    lengths = slot_lists.value_lengths().to_numpy()
    offsets = np.cumsum(lengths) - lengths
    for length in np.unique(lengths[lengths > 0]):
        bucket_rows = np.flatnonzero(lengths == length)
        block_size = BLOCK_WORDS // (length + 2) + 1
        for rows in np.split(
            bucket_rows, range(block_size, len(bucket_rows), block_size)
        ):
            yield rows, slots[offsets[rows, None] + np.arange(length)]


def _infer_topic_weights(
    word_weights: np.ndarray, initial_gamma: np.ndarray
) -> np.ndarray:
    """Infer each document's unnormalized topic weights (the variational parameter gamma).

    ``word_weights`` is indexed by document, word and topic.
    """
    gamma = np.tile(initial_gamma, (len(word_weights), 1))
    converged_gamma = np.empty_like(gamma)
    rows = np.arange(len(word_weights))
    while len(rows):
        new_gamma = _exp_digamma(gamma)
        normalizers = np.einsum("dwt,dt->dw", word_weights, new_gamma) + 1e-100
        new_gamma *= ((1 / normalizers)[:, None] @ word_weights)[:, 0]
        new_gamma += 1 / len(initial_gamma)
        unconverged = np.einsum("dt->d", np.abs(new_gamma - gamma)) > TOLERANCE * len(
            initial_gamma
        )
        gamma = new_gamma
        if not unconverged.all():
            converged_gamma[rows[~unconverged]] = gamma[~unconverged]
            rows = rows[unconverged]
            word_weights = word_weights[unconverged]
            gamma = gamma[unconverged]
    return converged_gamma


def _exp_digamma(x: np.ndarray) -> np.ndarray:
    """Approximate ``exp(digamma(x))`` to about twelve digits.

    Evaluates an asymptotic series at ``x + 6``, then applies the digamma recurrence six times to get back to ``x``.
    """
    product, shifted = x * (x + 5), x + 5.5
    correction = (
        (-2 * x - 5)
        * ((3 * product + 20) * product + 24)
        / (((product + 10) * product + 24) * product)
    )
    inverse_square = 1 / (shifted * shifted)
    # The highest-order coefficient is reduced to compensate for the truncated terms.
    series = inverse_square * 0.0068
    for coefficient in (
        -5_509_121 / 1_393_459_200,
        10_313 / 2_903_040,
        -37 / 5760,
        1 / 24,
    ):
        series += coefficient
        series *= inverse_square
    series += 1
    series *= shifted
    series *= np.exp(correction, out=correction)
    return series
