"""Select documents that resemble a target corpus using importance resampling.

Follows Xie et al., "Data Selection for Language Models via Importance Resampling" (2023). A bag-of-n-grams model
over hashed unigrams and bigrams is fitted to each of the target and raw corpora. A document's weight is its
likelihood ratio, and taking the top k by log weight plus Gumbel noise gives a weighted sample without replacement.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    lit,
    log,
    shiftrightunsigned,
    xxhash64,
)

from streamlens.llm.batches import slice_text_batches
from streamlens.llm.corpus import select_doc_bytes, sanitized_text
from streamlens.llm.spread import with_position
from streamlens.sources.scratch import materialize

# Matches runs of letters, digits and non-ASCII characters, or of punctuation. Case is preserved as a quality signal.
_TOKENS = re.compile(rb"[\w\x80-\xff]+|[^\w\s\x80-\xff]+")
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def hashed_ngrams(text: bytes, buckets: int) -> np.ndarray:
    """Return the hash bucket of every unigram and bigram in the text."""
    tokens = np.fromiter(map(zlib.crc32, _TOKENS.findall(text)), np.uint64)
    ngrams = np.concatenate([tokens, tokens[:-1] << 32 | tokens[1:]])
    return ((ngrams * _MULTIPLIER >> 32) * buckets >> 32).astype(np.intp)


def ngram_counts(docs: DataFrame, buckets: int) -> np.ndarray:
    """Count the n-grams in ``text`` per hash bucket. Each task pre-aggregates its counts before the shuffle."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in slice_text_batches(batches):
            ngrams = [
                hashed_ngrams(text, buckets) for text in batch["text"].to_pylist()
            ]
            counts += np.bincount(np.concatenate(ngrams), minlength=buckets)
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    partial_counts = docs.select(
        sanitized_text().cast("binary").alias("text")
    ).mapInArrow(count_partition, "bucket bigint, n bigint")
    totals = partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    return np.bincount(totals["bucket"].to_numpy(), totals["n"].to_numpy(), buckets)


def fit_log_ratios(
    raw: DataFrame, target: DataFrame, *, buckets: int = 1 << 14
) -> np.ndarray:
    """Return the log ratio of target probability to raw probability for each bucket.

    The target model is smoothed towards the raw model, so low-count buckets have little influence, and an empty
    target gives all documents the same weight.
    """
    raw_counts = ngram_counts(raw, buckets) + 1
    target_counts = ngram_counts(target, buckets)
    raw_probs = raw_counts / raw_counts.sum()
    return np.log(
        (target_counts + buckets * raw_probs)
        / (target_counts.sum() + buckets)
        / raw_probs
    )


def resample(
    docs: DataFrame, log_ratios: np.ndarray, sample_size: int, *, seed: int = 0
) -> DataFrame:
    """Sample documents by importance weight. Returns every ``doc_id`` with ``log_weight``, ``rank`` and ``kept``.

    The noise is a hash of the id and seed, so reruns are deterministic. Ranking uses a distributed sort, so
    ``sample_size`` may cover most of a corpus. Null and empty texts have log weight zero, and long texts are not
    truncated. Ties go to the smaller id, and duplicate rows each get their own rank. Rows without a ``doc_id`` and
    extra columns are ignored, and empty input returns no rows.
    """

    def compute_log_weights(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            weights = [
                log_ratios[hashed_ngrams(text, len(log_ratios))].sum()
                for text in batch["text"].to_pylist()
            ]
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "log_weight": np.array(weights)}
            )

    weights = materialize(
        select_doc_bytes(docs).mapInArrow(
            compute_log_weights, "doc_id bigint, log_weight double"
        ),
        "weights",
    )
    keyed = weights.withColumn(
        "key", col("log_weight") + gumbel_noise(col("doc_id"), seed)
    )
    ranked = with_position(keyed, desc("key"), "doc_id").withColumn(
        "rank", col("position") + 1
    )
    return ranked.select(
        "doc_id", "log_weight", "rank", (col("rank") <= sample_size).alias("kept")
    )


def gumbel_noise(key: Column, seed: int) -> Column:
    """Return a standard Gumbel variate that depends only on the key and the seed."""
    uniform = (shiftrightunsigned(xxhash64(key, lit(seed)), 12) + 0.5) / 2.0**52
    return -log(-log(uniform))


def labelled_examples(
    docs: DataFrame, labels: DataFrame, *, max_examples: int = 100_000
) -> DataFrame:
    """Return the documents whose ``doc_id`` is in ``labels``, sampling at most ``max_examples`` ids by hash.

    The limit keeps the ids small enough to broadcast, so no text is shuffled.
    """
    ids = (
        labels.select("doc_id")
        .distinct()
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )
    return docs.join(broadcast(ids), "doc_id", "left_semi")
