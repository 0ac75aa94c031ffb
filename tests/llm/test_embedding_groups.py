"""Tests for spherical cap filters and embedding groups, checked against brute-force pairwise comparison."""

from __future__ import annotations

import math

import numpy as np
import pytest

from streamlens.llm.cap_filters import CapFilters
from streamlens.llm.embedding_groups import embedding_groups
from tests.llm.rows import reference_connected_components, with_conflicting_columns

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<float>"


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def rotate_to_cosine(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Return random unit vectors with the given cosine similarity to the input unit vectors."""
    noise = rng.standard_normal(vectors.shape)
    orthogonal = l2_normalize(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def test_list_decoding_finds_all_filters_above_threshold():
    scores = np.random.default_rng(0).standard_normal((50, 3, 6))
    sums = (
        scores[:, 0, :, None, None]
        + scores[:, 1, None, :, None]
        + scores[:, 2, None, None, :]
    )
    decoded = CapFilters(codes=1, books=3, words=6, height=3.0, seed=0).decode(scores)
    assert (
        np.column_stack(decoded).tolist()
        == np.argwhere(sums.reshape(50, -1) >= 3.0).tolist()
    )


@pytest.mark.parametrize(
    ("vectors", "dimension"), [(100, 3), (10**5, 64), (10**10, 64)]
)
def test_pairs_at_threshold_share_a_filter_at_any_scale(vectors, dimension):
    rng = np.random.default_rng(1)
    filters = CapFilters.design(vectors, 0.95, 0.995, seed=0)
    base = l2_normalize(rng.standard_normal((300, dimension)))
    matches = [
        set(zip(*filters.passed(v, filters.codebooks(dimension))))
        for v in (base, rotate_to_cosine(base, 0.95, rng))
    ]
    assert len({row for row, _ in matches[0] & matches[1]}) >= 0.98 * 300
    assert len(matches[0]) < 100 * 300


def test_high_recall_just_above_threshold_and_no_matches_just_below(spark):
    rng = np.random.default_rng(2)
    base = l2_normalize(rng.standard_normal((800, 64)))
    vectors = np.vstack(
        [
            base,
            rotate_to_cosine(base[:400], 0.9501, rng),
            7 * rotate_to_cosine(base[400:], 0.9499, rng),
        ]
    )
    rows = sorted(
        embedding_groups(
            spark.createDataFrame(list(enumerate(vectors.tolist())), EMBEDDINGS_SCHEMA)
        ).collect()
    )
    assert sum(row[1:] == (1, row.vec_id - 800) for row in rows[800:1200]) >= 0.98 * 400
    assert all(row[1:] == (0, row.vec_id) for row in rows[400:800] + rows[1200:])


@pytest.mark.parametrize("chunk_rows", [16, 768])
def test_edges_are_counted_once_in_dense_clusters_duplicates_and_chains(
    spark, chunk_rows
):
    rng = np.random.default_rng(3)
    chain = [l2_normalize(rng.standard_normal((1, 32)))]
    for _ in range(30):
        chain.append(rotate_to_cosine(chain[-1], 0.99, rng))
    cluster = rotate_to_cosine(
        np.repeat(l2_normalize(rng.standard_normal((1, 32))), 90, axis=0), 0.995, rng
    )
    vectors = np.vstack(
        [
            cluster,
            cluster[:5],
            cluster[:1],
            2 * cluster[:2],
            *chain[::3],
            rng.standard_normal((100, 32)),
        ]
    )
    vectors = rng.permutation(vectors).astype(np.float32).astype(float)
    adjacency = l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.95
    components = reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    df = spark.createDataFrame(list(enumerate(vectors.tolist())), EMBEDDINGS_SCHEMA)
    rows = sorted(embedding_groups(df, recall=0.99999, chunk_rows=chunk_rows).collect())
    assert rows == [
        (vec_id, adjacency[vec_id].sum() - 1, components[vec_id])
        for vec_id in range(len(vectors))
    ]


def test_invalid_vectors_have_no_neighbors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ] * 2
    rows = [
        (20, [1.0, 0.0]),
        (21, [3e38, 1e30]),
        (22, [1.0, 0.0, 0.0]),
        (23, [-1.0]),
        (23, [-1.0]),
        (None, [1.0, 0.0]),
    ]
    df = with_conflicting_columns(
        spark.createDataFrame(
            [*enumerate(invalid_vectors), *rows, (24, [0.5] * 5000)], EMBEDDINGS_SCHEMA
        )
    )
    expected = [
        (20, 1, 20),
        (21, 1, 20),
        (22, 0, 22),
        (23, 1, 23),
        (23, 1, 23),
        (24, 0, 24),
    ]
    assert (
        sorted(embedding_groups(df).collect())
        == [(n, 0, n) for n in range(len(invalid_vectors))] + expected
    )
