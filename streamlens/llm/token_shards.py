"""Storage for a tokenized corpus as compressed, self-indexing shards.

Each shard is a single-row, Zstandard-compressed Parquet file. It holds whole documents in id order, encoded as a
wavelet matrix with its rank directory, plus their ids and lengths. Spark commits the files, so executor failures
leave no partial shards and any file system that Spark supports can be used.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from streamlens.llm.batches import (
    binary_array,
    split_ranges_by_size,
    slice_text_batches,
)
from streamlens.llm.corpus import select_doc_texts
from streamlens.llm.spread import with_partition_offset
from streamlens.llm.tokens import (
    ENCODE_BATCH_BYTES,
    ID_TYPE,
    Encoder,
    broadcast_encoder,
)
from streamlens.llm.wavelet import WaveletMatrix

# `part` is the id of a doc_id range partition; `offset` is the token count of that partition's preceding shards.
SHARD_SCHEMA = (
    "part bigint, offset bigint, n_tokens bigint, doc_ids array<bigint>, lengths array<bigint>,"
    " planes binary, directory binary"
)
_TOKEN_BATCH_SIZE = 1 << 19
_MATCH_BATCH_SIZE = 1 << 16


def write_token_shards(
    docs: DataFrame,
    folder: str,
    vocab_path: str,
    *,
    end_id: int,
    shard_tokens: int = 1 << 22,
) -> TokenShards:
    """Tokenize ``text`` with a vocabulary file, append ``end_id`` to each document and write shards to a new folder.

    Null and empty texts encode to ``end_id`` alone. Documents are never split, so a shard can exceed
    ``shard_tokens``. Rows with the same ``doc_id`` are all written, sorted by text; rows with a null id are
    dropped. Empty input produces a store with no shards. Other columns are ignored.
    """
    get_encoder = broadcast_encoder(docs.sparkSession, vocab_path, end_id)

    def build_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offset = 0
        for documents in _fill_shards(batches, get_encoder(), shard_tokens):
            doc_ids, token_ids = zip(*documents)
            matrix = WaveletMatrix.build(np.concatenate(token_ids))
            shard = {
                "part": TaskContext.get().partitionId(),
                "offset": offset,
                "n_tokens": matrix.length,
                "doc_ids": list(doc_ids),
                "lengths": list(map(len, token_ids)),
                "planes": matrix.planes.tobytes(),
                "directory": matrix.directory.tobytes(),
            }
            yield pa.RecordBatch.from_pylist([shard])
            offset += matrix.length

    sorted_docs = (
        select_doc_texts(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    sorted_docs.mapInArrow(build_shards, SHARD_SCHEMA).write.option(
        "maxRecordsPerFile", 1
    ).parquet(folder, compression="zstd")
    return TokenShards(docs.sparkSession, folder)


def _fill_shards(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, shard_tokens: int
) -> Iterator[list[tuple[int, np.ndarray]]]:
    documents, num_tokens = [], 0
    for batch in slice_text_batches(batches, ENCODE_BATCH_BYTES):
        token_ids, lengths = encoder.encode(batch["text"])
        for doc_id, doc_tokens in zip(
            batch["doc_id"].to_pylist(), np.split(token_ids, np.cumsum(lengths)[:-1])
        ):
            documents.append((doc_id, doc_tokens))
            num_tokens += len(doc_tokens)
            if num_tokens >= shard_tokens:
                yield documents
                documents, num_tokens = [], 0
    if documents:
        yield documents


class _Shard(NamedTuple):
    """A deserialized shard. ``start`` is its offset in the corpus; ``starts`` are document offsets within the shard."""

    start: int
    doc_ids: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    matrix: WaveletMatrix


class TokenShards:
    """Query interface for a folder of shards. Each task queries its own files; positions are global to the corpus."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        shards = with_partition_offset(
            spark.read.schema(SHARD_SCHEMA).parquet(folder), col("n_tokens")
        )
        self._shards = shards.withColumn("start", col("part_start") + col("offset"))

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start`` and token ``ids`` (packed as little-endian uint32)."""

        def decode_documents(shard: _Shard) -> Iterator[dict]:
            token_ids = shard.matrix.decode().astype(ID_TYPE)
            for first, end in split_ranges_by_size(shard.lengths, _TOKEN_BATCH_SIZE):
                starts = shard.starts[first:end]
                lengths = shard.lengths[first:end]
                doc_tokens = binary_array(
                    token_ids[starts[0] : starts[-1] + lengths[-1]], lengths
                )
                yield {
                    "doc_id": shard.doc_ids[first:end],
                    "start": shard.start + starts,
                    "ids": doc_tokens,
                }

        return self._ask(decode_documents, "doc_id bigint, start bigint, ids binary")

    def tokens_at(self, positions: Sequence[int]) -> DataFrame:
        """Return the ``token`` at each ``position``, skipping out-of-range positions."""
        requested = np.array(positions, np.int64)

        def lookup_tokens(shard: _Shard) -> Iterator[dict]:
            shard_positions = requested[
                (requested >= shard.start)
                & (requested < shard.start + shard.matrix.length)
            ]
            yield {
                "position": shard_positions,
                "token": shard.matrix.access(shard_positions - shard.start),
            }

        return self._ask(lookup_tokens, "position bigint, token bigint")

    def counts(self, tokens: Sequence[int]) -> DataFrame:
        """Return the occurrence count ``n`` of each ``token`` without decoding the shards."""
        unique_tokens = np.unique(np.array(tokens, np.int64))

        def count_tokens(shard: _Shard) -> Iterator[dict]:
            counts = [
                shard.matrix.rank(token, shard.matrix.length)
                for token in unique_tokens.tolist()
            ]
            yield {"token": unique_tokens, "n": np.array(counts, np.int64)}

        return (
            self._ask(count_tokens, "token bigint, n bigint")
            .groupBy("token")
            .agg(F.sum("n").alias("n"))
        )

    def occurrences(self, token: int) -> DataFrame:
        """Return every ``position`` of a token, with the ``doc_id`` and the ``offset`` within that document."""

        def find_occurrences(shard: _Shard) -> Iterator[dict]:
            count = shard.matrix.rank(token, shard.matrix.length)
            for first in range(0, count, _MATCH_BATCH_SIZE):
                positions = shard.matrix.select(
                    token, np.arange(first, min(count, first + _MATCH_BATCH_SIZE))
                )
                doc_indices = np.searchsorted(shard.starts, positions, side="right") - 1
                offsets = positions - shard.starts[doc_indices]
                yield {
                    "position": shard.start + positions,
                    "doc_id": shard.doc_ids[doc_indices],
                    "offset": offsets,
                }

        return self._ask(
            find_occurrences, "position bigint, doc_id bigint, offset bigint"
        )

    def _ask(self, query: Callable[[_Shard], Iterator[dict]], schema: str) -> DataFrame:
        def run_query(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(len(batch)):
                    yield from map(
                        pa.record_batch,
                        query(_open_shard(batch.slice(i, 1).to_pylist()[0])),
                    )

        return self._shards.mapInArrow(run_query, schema)


def _open_shard(row: dict) -> _Shard:
    lengths = np.array(row["lengths"])
    matrix = WaveletMatrix.from_bytes(row["n_tokens"], row["planes"], row["directory"])
    return _Shard(
        row["start"],
        np.array(row["doc_ids"]),
        np.cumsum(lengths) - lengths,
        lengths,
        matrix,
    )
