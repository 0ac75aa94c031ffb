"""Tests for source mixing: target sizes, balanced sampling and inclusion probabilities."""

from __future__ import annotations

import numpy as np
import pytest

from streamlens.llm import cube
from streamlens.llm.mixing import weight_by_name, weight_round_robin, mix_sources
from streamlens.operators import skew
from tests.llm.rows import documents, make_edge_case_documents


def test_flight_phase_preserves_totals_and_inclusion_probabilities():
    rng = np.random.default_rng(0)
    sizes = -np.sort(-rng.lognormal(4, 1, 120).round())
    probs = rng.uniform(0.1, 0.9, 120)
    mean = np.zeros(120)
    for _ in range(400):
        selection = probs.copy()
        cube.run_flight_phase(selection, sizes, rng, leave=2)
        assert len(cube.fractional_units(selection)) <= 2
        assert (selection.sum(), selection @ sizes) == pytest.approx(
            (probs.sum(), probs @ sizes)
        )
        mean += selection / 400
    assert np.abs(mean - probs).max() < 0.1


@pytest.mark.parametrize(
    "sizes", [[5] * 40, [0] * 40, [90] + [5] * 39, [2000, *range(300, 0, -2)]]
)
def test_landing_phase_rounds_all_units_and_keeps_totals_within_tolerance(sizes):
    sizes, probs = np.array(sizes, float), np.full(len(sizes), 0.4)
    cube.run_landing_phase(probs, sizes, np.random.default_rng(1))
    assert set(probs) == {0, 1} and abs(probs.sum() - 0.4 * len(sizes)) <= 3
    assert abs((probs - 0.4) @ sizes) <= 45


def test_sources_meet_targets_regardless_of_partitioning(spark, monkeypatch):
    rng = np.random.default_rng(2)
    counts = {"a": 1500, "b": 300, "c": 5, "Z": 200, "é": 250, None: 400}
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        (n, "w " * int(rng.lognormal(3, 1)), "en", source, 0)
        for n, source in enumerate(sources)
    ]
    docs = documents(spark, [], *rows)
    mix = (
        mix_sources(docs, weight_round_robin([1, 2, 3]), cell_docs=700)
        .toPandas()
        .fillna({"source": "null"})
    )
    groups = mix.assign(taken=mix.copies * mix["size"]).groupby("source")
    targets = groups.target.first()
    sizes = groups["size"].sum()

    size_per_weight = (sizes.sum() - 3 * sizes["c"]) / 11
    weights = {"Z": 1, "a": 2, "b": 3, "é": 2, "null": 3}
    assert targets.to_dict() == pytest.approx(
        {"c": 3 * sizes["c"]}
        | {name: w * size_per_weight for name, w in weights.items()}
    )
    assert ((groups.taken.sum() - targets).abs() < 0.002 * targets).all()
    assert ((groups.copies.sum() - groups.size() * targets / sizes).abs() <= 3).all()
    assert (
        (mix.copies - mix.target / mix.source_size).abs() < 1
    ).all() and mix.copies.max() == 3

    monkeypatch.setattr(skew, "BROADCAST_BYTES", -1)
    repartitioned_mix = mix_sources(
        docs.repartition(5), weight_round_robin([1, 2, 3]), cell_docs=700
    )
    assert dict(repartitioned_mix.select("doc_id", "copies").collect()) == dict(
        zip(mix.doc_id, mix.copies)
    )


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(spark):
    rows = [
        (n, "w " * size, "en", source, 0)
        for n, (source, size) in enumerate({"a": 88, "b": 11, "c": 1}.items())
    ]
    mix = mix_sources(
        documents(spark, [], *rows, (3, "w", "en", "unlisted", 0)),
        weight_by_name({"a": 1, "b": 1, "c": 2}),
    )
    assert dict(mix.select("source", "target").collect()) == {
        "a": 65,
        "b": 33,
        "c": 3,
        "unlisted": 0,
    }


def test_edge_case_rows_get_size_and_copy_count(spark):
    docs, texts = make_edge_case_documents(spark, [])
    input_df = docs.unionByName(
        documents(spark, [], (2000, None, None, "wordless", None)),
        allowMissingColumns=True,
    )
    rows = mix_sources(input_df, weight_round_robin([1, 2, 3])).collect()
    expected_sizes = [
        (doc_id, len(text.encode().split())) for doc_id, text in [*texts, (2000, "")]
    ]
    assert sorted((row.doc_id, row.size) for row in rows) == sorted(expected_sizes)
    assert all(0 <= row.copies <= 3 for row in rows)
    assert [(row.target, row.copies) for row in rows if row.source == "wordless"] == [
        (0, 0)
    ]
