"""Group near-duplicate embeddings: bucket vectors by cap filter, then verify pairs by exact cosine similarity.

A vector passes dozens of filters, and most vectors have no match in any of them. So only a compact sign sketch is
shuffled to each bucket first, and full vectors are shuffled only for candidates with a similar sketch.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exists,
    explode,
    first,
    forall,
    lit,
    posexplode,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from streamlens.llm.batches import binary_array, rebatch_by_group
from streamlens.llm.cap_filters import CapFilters
from streamlens.llm.spread import partition_into_tiles, merge_labels
from streamlens.operators.graphs import component_links
from streamlens.operators.skew import broadcast_or_salted_join
from streamlens.sources.scratch import materialize

SKETCH_BITS = 256
# Sketches are similar if their Hamming distance is at most this many standard deviations above the expected
# distance for a pair at the cosine threshold.
SKETCH_SLACK = 5
_DECODE_BATCH_SIZE = 256


def embedding_groups(
    embeddings: DataFrame,
    *,
    cosine: float = 0.95,
    recall: float = 0.995,
    seed: int = 0,
    chunk_rows: int = 768,
) -> DataFrame:
    """Return each ``vec_id`` with its neighbor count, ``n_links``, and its component's smallest id, ``component_id``.

    Two rows are linked if the double-precision cosine similarity of their ``embedding`` values is at least ``cosine``.
    A pair at the threshold is found with probability about ``recall``, and closer pairs with higher probability;
    identical vectors are always linked. Buckets with more than ``chunk_rows`` vectors are verified tile by tile, and
    tasks return counts and one link per row, never all pairs.

    Vectors that are null, empty or zero, or contain a null or non-finite element, are never linked; nor are vectors
    of different dimensions. Duplicate rows, and rows that share an id, each produce a row based on their own vector.
    Rows with a null ``vec_id`` and extra columns are ignored, and empty input produces empty output.
    """
    if not (0 < cosine <= 1 and 0 < recall < 1):
        raise ValueError(
            "cosine must be above 0 and at most 1, and recall between 0 and 1"
        )
    is_finite = forall(
        "embedding", lambda value: value.isNotNull() & (F.abs(value) < float("inf"))
    )
    is_valid = is_finite & exists("embedding", lambda value: value != 0)
    digest = when(is_valid, unhex(sha2(col("embedding").cast("string"), 256))).alias(
        "digest"
    )
    rows = embeddings.filter(col("vec_id").isNotNull()).select(
        col("vec_id").cast("bigint"), "embedding", digest
    )
    digests = materialize(rows.drop("embedding"), "vector-digests")

    node = struct(F.min("vec_id").alias("vec_id"), "digest").alias("node")
    by_digest = rows.dropna(subset="digest").groupBy("digest")
    deduplicated = by_digest.agg(
        node, count("*").alias("copies"), first("embedding").alias("embedding")
    ).drop("digest")
    filters = CapFilters.design(digests.count(), cosine, recall, seed)
    schema = deduplicated.withColumns(
        {"filters": lit(None).cast("array<bigint>"), "sketch": lit(b"")}
    ).schema
    vectors = materialize(
        deduplicated.mapInArrow(partial(_assign_filters, filters=filters), schema),
        "filter-lists",
    )
    links = materialize(
        _verified_links(
            _find_candidates(vectors, cosine, chunk_rows), cosine, chunk_rows
        ),
        "vector-links",
    )

    counts = vectors.select("node", (col("copies") - 1).alias("n")).unionByName(
        links.drop("partner")
    )
    linked = (
        counts.filter(col("n") > 0).groupBy("node").agg(F.sum("n").alias("n_links"))
    )
    linked = linked.join(component_links(links, "node", "partner"), "node", "left")
    linked = linked.select(
        "node.digest",
        "n_links",
        coalesce("component.vec_id", "node.vec_id").alias("component"),
    )
    joined = broadcast_or_salted_join(
        digests, materialize(linked, "linked-vectors"), by="digest", spread="vec_id"
    )
    n_links = coalesce("n_links", lit(0))
    component_id = coalesce("component", "vec_id")
    return joined.select(
        "vec_id", n_links.alias("n_links"), component_id.alias("component_id")
    )


def _find_candidates(vectors: DataFrame, cosine: float, chunk_rows: int) -> DataFrame:
    """Return the vectors whose sketch is similar to another sketch in at least one of their buckets."""
    keyed = vectors.withColumn("key", xxhash64("node"))
    flip_prob = math.acos(cosine) / math.pi
    most_flips = SKETCH_BITS * flip_prob + SKETCH_SLACK * math.sqrt(
        1 + SKETCH_BITS * flip_prob * (1 - flip_prob)
    )
    members = keyed.select("key", "sketch", explode("filters").alias("bucket"))
    tiles = partition_into_tiles(members, spread="key", chunk_rows=chunk_rows)
    matched_keys = (
        tiles.mapInArrow(
            partial(_similar_sketches, most_flips=most_flips), "key bigint"
        )
        .groupBy("key")
        .count()
    )
    joined = broadcast_or_salted_join(
        keyed.drop("sketch"),
        materialize(matched_keys, "similar-sketches"),
        by="key",
        spread="key",
    )
    return materialize(joined.dropna(subset="count").drop("key", "count"), "suspects")


def _similar_sketches(
    batches: Iterable[pa.RecordBatch], most_flips: float
) -> Iterator[pa.RecordBatch]:
    for batch, bounds in rebatch_by_group(batches, "bucket", "tile"):
        bits = np.unpackbits(
            np.frombuffer(b"".join(np.asarray(batch["sketch"])), np.uint8)
        ).reshape(-1, SKETCH_BITS)
        tiles = np.split(2 * bits.astype(np.float32) - 1, bounds[1:-1])
        match_counts = [
            (signs @ signs.T >= SKETCH_BITS - 2 * most_flips).sum(axis=1)
            for signs in tiles
        ]
        yield batch.select(["key"]).filter(np.concatenate(match_counts) > 1)


def _verified_links(candidates: DataFrame, cosine: float, chunk_rows: int) -> DataFrame:
    """Verify each candidate pair only in its first shared filter, tracked by listing each row's earlier filters."""
    members = candidates.select("*", posexplode("filters").alias("place", "bucket"))
    members = members.withColumn("earlier", F.slice("filters", 1, col("place"))).drop(
        "filters", "place"
    )
    schema = candidates.select(
        "node", col("node").alias("partner"), col("copies").alias("n")
    ).schema
    return partition_into_tiles(
        members, spread="node", chunk_rows=chunk_rows
    ).mapInArrow(partial(_verify_tiles, cosine=cosine), schema)


def _normalize_vectors(vectors: pa.ListArray) -> np.ndarray:
    """L2-normalize vectors of equal dimension into float64 rows. Scaling first keeps the squares from overflowing."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _assign_filters(
    batches: Iterable[pa.RecordBatch], filters: CapFilters
) -> Iterator[pa.RecordBatch]:
    get_codebooks = lru_cache(maxsize=2)(filters.codebooks)
    for batch in batches:
        dimensions = batch["embedding"].value_lengths().to_numpy()
        for dimension in np.unique(dimensions).tolist():
            dimension_batch = batch.filter(dimensions == dimension)
            hyperplanes = np.random.default_rng(filters.seed).standard_normal(
                (dimension, SKETCH_BITS)
            )
            for start in range(0, len(dimension_batch), _DECODE_BATCH_SIZE):
                chunk = dimension_batch.slice(start, _DECODE_BATCH_SIZE)
                unit_vectors = _normalize_vectors(chunk["embedding"])
                row_indices, filter_ids = filters.passed(
                    unit_vectors, get_codebooks(dimension)
                )
                offsets = np.searchsorted(
                    row_indices, np.arange(len(chunk) + 1)
                ).astype(np.int32)
                sketches = binary_array(
                    np.packbits(unit_vectors @ hyperplanes > 0),
                    np.full(len(chunk), SKETCH_BITS // 8),
                )
                with_filters = chunk.append_column(
                    "filters", pa.ListArray.from_arrays(offsets, filter_ids)
                )
                yield with_filters.append_column("sketch", sketches)


def _verify_tiles(
    batches: Iterable[pa.RecordBatch], cosine: float
) -> Iterator[pa.RecordBatch]:
    """Yield each node with new links in a tile, their count ``n`` (including duplicates) and a connected ``partner``."""
    for batch, bounds in rebatch_by_group(batches, "bucket", "tile"):
        labels = np.arange(len(batch))
        counts = np.zeros(len(batch), np.int64)
        copies = batch["copies"].to_numpy()
        for start, end in zip(bounds, bounds[1:]):
            left, right = start + _new_pairs(batch.slice(start, end - start), cosine)
            np.add.at(counts, left, copies[right])
            np.add.at(counts, right, copies[left])
            merge_labels(labels, left, right)
        linked_rows = np.flatnonzero(counts)
        nodes = batch["node"].take(linked_rows)
        partners = batch["node"].take(labels[linked_rows])
        yield pa.record_batch(
            {"node": nodes, "partner": partners, "n": counts[linked_rows]}
        )


def _new_pairs(tile: pa.RecordBatch, cosine: float) -> np.ndarray:
    """Return the row indices of each similar pair that belongs to this tile and shares no earlier filter."""
    unit_vectors = _normalize_vectors(tile["embedding"])
    side = tile["side"].to_numpy()
    is_match = np.triu(unit_vectors @ unit_vectors.T >= cosine, 1) & (
        side[:, None] == -side
    )
    matched_rows = np.flatnonzero(is_match.any(axis=0) | is_match.any(axis=1))
    earlier_filters = tile["earlier"].take(matched_rows)
    filter_ids, columns = np.unique(
        earlier_filters.flatten().to_numpy(), return_inverse=True
    )
    membership = np.zeros((len(matched_rows), len(filter_ids)), np.float32)
    membership[earlier_filters.value_parent_indices().to_numpy(), columns] = 1
    return matched_rows[
        np.array(
            np.nonzero(
                is_match[np.ix_(matched_rows, matched_rows)]
                & (membership @ membership.T == 0)
            )
        )
    ]
