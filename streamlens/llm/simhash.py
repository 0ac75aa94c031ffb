"""Near-duplicate document clustering using SimHash fingerprints and bit-sliced Hamming distance.

However their bits are split into bands, fingerprints within a small Hamming distance match on most bands, so each is
bucketed by every combination of bands that could match (Manku et al., 2007). Buckets are stored as 64 bit planes,
where each word holds one bit of 64 fingerprints, so carry-save counters update 64 distances per bitwise operation.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lit,
    struct,
    xxhash64,
)

from streamlens.llm.batches import (
    split_ranges_by_size,
    positions_within_runs,
    slice_text_batches,
    rebatch_by_group,
)
from streamlens.llm.corpus import select_doc_bytes
from streamlens.llm.spread import partition_into_tiles, merge_labels
from streamlens.operators.graphs import component_links
from streamlens.operators.skew import broadcast_or_salted_join
from streamlens.sources.scratch import materialize

BITS = LANES = 64
HASH_SEED = 42
# Target bucket size for unrelated fingerprints, which determines the number of bits in a bucket key.
BUCKET_ROWS = 1024
_ALL_LANES = np.uint64(2**LANES - 1)
_COMPARISON_BATCH_SIZE = 1 << 14


def simhash_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 3,
    chunk_rows: int = 4096,
) -> DataFrame:
    """Return each document's ``doc_id``, 64-bit ``fingerprint`` and ``component_id`` (its component's smallest id).

    Fingerprints are linked if their Hamming distance is at most ``max_distance``, with no false negatives. Identical
    fingerprints are deduplicated first, buckets larger than ``chunk_rows`` are compared tile by tile, and each task
    emits at most one link per row.

    Null texts and texts without words have fingerprint zero and are linked as usual. Long texts are not truncated.
    Duplicate rows and rows with the same id each produce an output row based on their own text. Rows with a null
    ``doc_id`` and extra columns are ignored. Empty input returns no rows.
    """
    if shingle_words < 1 or not 0 <= max_distance < BITS:
        raise ValueError(
            "shingle_words must be positive, and max_distance from 0 to 63"
        )
    schema = "doc_id bigint, fingerprint bigint"
    fingerprints = select_doc_bytes(docs).mapInArrow(
        partial(_fingerprints, shingle_words=shingle_words), schema
    )
    fingerprints = materialize(fingerprints, "fingerprints")
    node = struct(F.min("doc_id").alias("doc_id"), "fingerprint").alias("node")
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(node, count("*").alias("copies")),
        "fingerprint-classes",
    )

    links = near_duplicate_links(nodes.drop("copies"), max_distance, chunk_rows)
    clustered = nodes.join(component_links(links, "node", "partner"), "node", "left")
    clustered = clustered.filter(col("component").isNotNull() | (col("copies") > 1))
    components = clustered.select(
        "fingerprint", coalesce("component.doc_id", "node.doc_id").alias("component")
    )
    labelled = broadcast_or_salted_join(
        fingerprints,
        materialize(components, "groups"),
        by="fingerprint",
        spread="doc_id",
    )
    return labelled.select(
        "doc_id", "fingerprint", coalesce("component", "doc_id").alias("component_id")
    )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the signed SimHash: the bits set in over half of the shingle hashes. Lowercasing is ASCII-only."""
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*[words[offset:] for offset in range(min(shingle_words, len(words)))]),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = _bits(hashes).sum(axis=0, dtype=np.uint32)
    return int(
        np.packbits(bit_counts > len(hashes) // 2, bitorder="little").view("<i8")[0]
    )


def _fingerprints(
    batches: Iterable[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        fingerprints = [
            fingerprint(text, shingle_words) for text in batch["text"].to_pylist()
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "fingerprint": pa.array(fingerprints, pa.int64()),
            }
        )


def near_duplicate_links(
    fingerprints: DataFrame, max_distance: int, chunk_rows: int
) -> DataFrame:
    """Return (node, partner) links connecting all near-duplicates in a materialized (node, fingerprint) table."""
    masks = key_masks(fingerprints.count(), max_distance)
    bucket_keys = [
        xxhash64(lit(mask), col("fingerprint").bitwiseAND(mask)) for mask in masks
    ]
    bucketed = fingerprints.withColumn("bucket", explode(array(*bucket_keys)))
    tiles = partition_into_tiles(bucketed, spread="fingerprint", chunk_rows=chunk_rows)
    schema = fingerprints.select("node", col("node").alias("partner")).schema
    return tiles.mapInArrow(
        partial(_link_near_duplicates, max_distance=max_distance), schema
    )


def key_masks(num_fingerprints: int, max_distance: int) -> list[int]:
    """Return signed masks such that near-duplicates match under at least one. Larger inputs get more, longer keys."""
    min_key_bits = math.log2(max(1, num_fingerprints / BUCKET_ROWS))
    num_bands = next(
        (
            n
            for n in range(max_distance + 1, BITS)
            if BITS * (n - max_distance) / n >= min_key_bits
        ),
        BITS,
    )
    masks = [
        sum(1 << bit for bit in range(band, BITS, num_bands))
        for band in range(num_bands)
    ]
    return (
        np.array(
            list(map(sum, combinations(masks, num_bands - max_distance))), np.uint64
        )
        .view(np.int64)
        .tolist()
    )


def _link_near_duplicates(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare each row with its own block and its tile's later blocks. Matches outside the tile are also valid."""
    for batch, bounds in rebatch_by_group(batches, "bucket", "tile"):
        fingerprints = batch["fingerprint"].to_numpy().view(np.uint64)
        indices = np.arange(len(batch))
        planes = bit_planes(fingerprints)
        labels = indices.copy()
        block_counts = (
            np.repeat(bounds[1:] - 1, np.diff(bounds)) // LANES - indices // LANES + 1
        )
        for start, end in split_ranges_by_size(block_counts, _COMPARISON_BATCH_SIZE):
            queries = np.repeat(indices[start:end], block_counts[start:end])
            blocks = queries // LANES + positions_within_runs(block_counts[start:end])
            matches, lanes = find_matching_lanes(
                planes, fingerprints[queries], blocks, max_distance
            )
            neighbors = LANES * blocks[matches] + lanes
            in_bounds = neighbors < len(batch)
            merge_labels(labels, queries[matches[in_bounds]], neighbors[in_bounds])
        linked = np.flatnonzero(labels != indices)
        yield pa.record_batch(
            {
                "node": batch["node"].take(linked),
                "partner": batch["node"].take(labels[linked]),
            }
        )


def bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose to bit planes: bit ``lane`` of word ``[bit, block]`` belongs to fingerprint ``64 * block + lane``."""
    padded = np.append(fingerprints, np.zeros(-len(fingerprints) % LANES, np.uint64))
    return np.packbits(
        np.ascontiguousarray(_bits(padded).T), axis=1, bitorder="little"
    ).view("<u8")


def find_matching_lanes(
    planes: np.ndarray, queries: np.ndarray, blocks: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each query with its block and return the query index and lane of every pair within ``max_distance``.

    Counters are initialized to overflow once the distance exceeds ``max_distance``. A comparison exits early when
    all its lanes have overflowed, which takes about a third of the planes for unrelated fingerprints.
    """
    counter_bits = max(1, max_distance.bit_length())
    bias = (1 << counter_bits) - 1 - max_distance
    counters = np.array(
        [
            np.full(len(queries), _ALL_LANES * (bias >> digit & 1))
            for digit in range(counter_bits)
        ]
    )
    indices = np.arange(len(queries))
    overflow = np.zeros(len(queries), np.uint64)
    for bit in range(0, BITS, 2):
        diff_a, diff_b = (
            planes[plane, blocks] ^ (_ALL_LANES * (queries >> plane & 1))
            for plane in (bit, bit + 1)
        )
        carry = (diff_a & diff_b) | (counters[0] & (diff_a ^ diff_b))
        counters[0] ^= diff_a ^ diff_b
        for digit in range(1, counter_bits):
            counters[digit], carry = counters[digit] ^ carry, counters[digit] & carry
        overflow |= carry
        if bit % 8 == 6:
            active = overflow != _ALL_LANES
            indices, queries, blocks, overflow = (
                indices[active],
                queries[active],
                blocks[active],
                overflow[active],
            )
            counters = counters[:, active]
    matches, lanes = np.nonzero(_bits(~overflow))
    return indices[matches], lanes


def _bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
