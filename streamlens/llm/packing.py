"""Build training sequences that need no padding and never cross document boundaries.

Follows Pouransari et al., "Dataset Decomposition" (2024): a document is split by the binary decomposition of its
length, each chunk becomes its own sequence, and sequences are bucketed by length for batching.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from streamlens.llm.batches import binary_array, slice_text_batches
from streamlens.llm.corpus import select_doc_texts
from streamlens.llm.spread import ROW_BITS
from streamlens.llm.tokens import ENCODE_BATCH_BYTES, broadcast_encoder

PIECE_SCHEMA = "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, batch_id bigint"
# Sequence and batch id layout, high bits to low: bucket (from this bit up), partition id, per-partition counter.
_BUCKET_SHIFT = 58


def pack_documents(
    docs: DataFrame,
    vocabulary: str,
    *,
    end_id: int,
    max_length: int = 1024,
    batch_tokens: int = 16384,
) -> DataFrame:
    """Tokenize ``text``, append ``end_id``, and return one row per sequence.

    ``ids`` holds ``length`` little-endian uint32 token ids, beginning at offset ``start`` of the document's
    ``doc_tokens`` tokens. Sorting by ``sequence_id`` orders rows by bucket. Sequences that share a ``batch_id`` have
    the same length and total ``batch_tokens`` tokens. To avoid a shuffle, each task may leave one partial batch per
    bucket. Sequence and batch ids are unique but not consecutive, and depend on the input partitioning.

    A null or empty text yields one sequence containing the end id, and a long text yields as many ``max_length``
    sequences as it fills. Duplicate rows are each packed, so an upsampled corpus keeps its weights. Rows without a
    ``doc_id`` and extra columns are ignored, and empty input returns no rows.
    """
    if (
        max_length < 1
        or max_length.bit_count() != 1
        or batch_tokens < 1
        or batch_tokens % max_length
    ):
        raise ValueError("max_length must be a power of two that divides batch_tokens")
    get_encoder = broadcast_encoder(docs.sparkSession, vocabulary, end_id)

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket_counts = Counter()
        for batch in slice_text_batches(batches, ENCODE_BATCH_BYTES):
            token_ids, doc_tokens = get_encoder().encode(batch["text"])
            doc_indices, lengths = decompose_lengths(doc_tokens, max_length)
            positions = _positions_in_buckets(lengths, bucket_counts)
            base_ids = (
                np.log2(lengths).astype(np.int64) << _BUCKET_SHIFT
                | TaskContext.get().partitionId() << ROW_BITS
            )
            columns = {
                "doc_id": batch["doc_id"].take(doc_indices).cast(pa.int64()),
                "start": np.cumsum(lengths)
                - lengths
                - (np.cumsum(doc_tokens) - doc_tokens)[doc_indices],
                "length": lengths,
                "ids": binary_array(token_ids, lengths),
                "doc_tokens": doc_tokens[doc_indices],
                "sequence_id": base_ids + positions,
                "batch_id": base_ids + positions * lengths // batch_tokens,
            }
            yield pa.record_batch(columns)

    # Sort so that a retried task assigns the same sequence ids regardless of input row order.
    return (
        select_doc_texts(docs)
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(pack_partition, PIECE_SCHEMA)
    )


def decompose_lengths(
    doc_tokens: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and length of every chunk, longest first within each document."""
    powers = max_length >> np.arange(max_length.bit_length())
    counts = doc_tokens[:, None] // powers
    counts[:, 1:] %= 2
    doc_indices = np.repeat(np.arange(len(doc_tokens)), counts.sum(axis=1))
    return doc_indices, np.repeat(np.tile(powers, len(doc_tokens)), counts.ravel())


def _positions_in_buckets(lengths: np.ndarray, bucket_counts: Counter) -> np.ndarray:
    """Return each chunk's position in its length bucket, continuing from and updating ``bucket_counts``."""
    positions = np.empty_like(lengths)
    for length in np.unique(lengths).tolist():
        indices = np.flatnonzero(lengths == length)
        positions[indices] = bucket_counts[length] + np.arange(len(indices))
        bucket_counts[length] += len(indices)
    return positions


def write_buckets(sequences: DataFrame, output_dir: str) -> None:
    """Write sequences to a new Parquet directory, partitioned by length and in batch order, for a length curriculum."""
    sequences.sortWithinPartitions("length", "sequence_id").write.partitionBy(
        "length"
    ).parquet(output_dir)
