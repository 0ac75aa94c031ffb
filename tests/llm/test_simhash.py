"""Tests for SimHash fingerprints, bit-sliced Hamming distances and groups, checked against brute force."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from streamlens.llm.corpus import WORD_PATTERN
from streamlens.llm.simhash import (
    bit_planes,
    key_masks,
    find_matching_lanes,
    near_duplicate_links,
    simhash_groups,
)
from tests.llm.rows import (
    make_edge_case_documents,
    generate_prose,
    reference_connected_components,
)


def reference_fingerprint(text: str) -> int:
    words = re.findall(
        WORD_PATTERN, re.sub("[A-Z]", lambda match: match[0].lower(), text)
    )
    shingles = [
        words[start : start + 3] for start in range(max(1, len(words) - 2)) if words
    ]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def generate_similar_fingerprints(count: int, most_flips: int) -> list[int]:
    """Generate distinct fingerprints by flipping up to `most_flips` bits of an earlier one."""
    rng = random.Random(count)
    fingerprints = [0, 2**64 - 1]
    while len(fingerprints) < count:
        candidate = rng.choice(fingerprints) ^ sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(1, most_flips))
        )
        fingerprints += [candidate] * (candidate not in fingerprints)
    return fingerprints


@pytest.mark.parametrize("distance", [0, 1, 2, 3, 4, 9])
def test_bit_sliced_counters_find_exactly_the_lanes_within_distance(distance):
    fingerprints = np.array(generate_similar_fingerprints(128, 5), np.uint64)
    queries, blocks = np.divmod(np.arange(256), 2)
    hits, lanes = find_matching_lanes(
        bit_planes(fingerprints), fingerprints[queries], blocks, distance
    )
    expected = np.argwhere(
        np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= distance
    )
    assert (
        np.column_stack([queries[hits], 64 * blocks[hits] + lanes]).tolist()
        == expected.tolist()
    )


@pytest.mark.parametrize(
    ("count", "keys"), [(0, 4), (10**6, 4), (10**10, 10), (10**12, 20)]
)
def test_any_three_bit_flips_leave_at_least_one_key_unchanged(count, keys):
    masks = key_masks(count, 3)
    assert len(masks) == keys
    assert all(
        any(mask & sum(1 << n for n in bits) == 0 for mask in masks)
        for bits in combinations(range(64), 3)
    )


@pytest.mark.parametrize("chunk_rows", [4, 4096])
def test_skewed_buckets_preserve_connected_components(spark, chunk_rows):
    fingerprints = generate_similar_fingerprints(500, 5)
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    edges = near_duplicate_links(
        spark.createDataFrame(list(enumerate(signed)), "node long, fingerprint long"),
        3,
        chunk_rows,
    )
    pairs = [
        (a, b)
        for a, b in combinations(range(500), 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    assert reference_connected_components(
        range(500), edges.collect()
    ) == reference_connected_components(range(500), pairs)


def test_groups_match_all_pairs_comparison(spark):
    near_duplicates = [
        generate_prose(seed % 4, 1500) + f" edit{seed}" * (seed // 8)
        for seed in range(40)
    ]
    docs, texts = make_edge_case_documents(
        spark,
        [*near_duplicates, near_duplicates[0].upper(), "two\twords", generate_prose(8)],
    )
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in texts]
    pairs = [
        (left, right)
        for left, right in combinations(fingerprints, 2)
        if (left[1] ^ right[1]).bit_count() <= 3
    ]
    components = reference_connected_components(fingerprints, pairs)
    rows = [
        (row.doc_id, row.fingerprint % 2**64, row.component_id)
        for row in simhash_groups(docs).collect()
    ]
    assert sorted(rows) == sorted((*row, components[row][0]) for row in fingerprints)
    assert len(set(components.values())) < len({value for _, value in fingerprints}) - 3
