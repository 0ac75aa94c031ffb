"""Tests for the corpus pipeline stages, and for every report on empty and sample tables."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from streamlens.llm import queries
from streamlens.llm.corpus import DOCUMENT_COLUMNS
from tests.llm.rows import documents, make_edge_case_documents, generate_prose

# Maps each report to its input table. These reports return one row per input row.
REPORTS = {
    queries.secret_findings: "documents",
    queries.token_shard_contents: "documents",
    queries.repeated_text_removal: "documents",
    queries.source_mix: "documents",
    queries.url_verdicts: "pages",
    queries.quality_verdicts: "documents",
    queries.near_duplicate_documents: "documents",
    queries.importance_sample: "documents",
    queries.near_duplicate_embeddings: "embeddings",
}


@pytest.fixture(scope="module")
def empty_corpus(spark, sample, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("empty-corpus")
    for name in ("documents", "labels", "pages", "embeddings"):
        spark.read.parquet(f"{sample}/{name}.parquet").limit(0).write.parquet(
            f"{corpus_dir}/{name}.parquet"
        )
    return str(corpus_dir)


@pytest.mark.parametrize(
    "report", [*REPORTS, queries.packed_pieces, corpus_pipeline.run]
)
def test_empty_tables_produce_empty_results(spark, empty_corpus, report):
    assert report(spark, empty_corpus).collect() == []


@pytest.mark.parametrize(("report", "table"), REPORTS.items())
def test_reports_return_one_row_per_input_row(spark, data_root, report, table):
    data_dir = f"{data_root}/sf0.001"
    ids = [
        row[0] for row in spark.read.parquet(f"{data_dir}/{table}.parquet").collect()
    ]
    assert sorted(row[0] for row in report(spark, data_dir).collect()) == sorted(ids)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stages_handle_edge_case_rows(spark, name, stage):
    docs, texts = make_edge_case_documents(
        spark, [generate_prose(seed) for seed in range(20, 35)]
    )
    result = stage(spark, docs, "")
    assert name == "packing" or result.dtypes == docs.select(*DOCUMENT_COLUMNS).dtypes
    output_counts = Counter(
        row.doc_id for row in result.collect() if name != "packing" or row.start == 0
    )
    input_counts = Counter(doc_id for doc_id, _ in texts)
    assert output_counts and set(output_counts) <= set(input_counts)
    if name in ("secret_scan", "packing"):
        assert output_counts == input_counts
    elif name == "source_mixing":
        assert all(
            output_counts[doc_id] <= 3 * input_counts[doc_id]
            for doc_id in output_counts
        )
    else:
        assert (
            output_counts[1000] == {"quality_rules": 3, "simhash_near_dedup": 1}[name]
        )


def test_pipeline_applies_every_stage_end_to_end(spark, tmp_path):
    # The token is a fake credential.
    text_with_secret = generate_prose(70) + ' token = "made-up-for-the-test"'
    injected_texts = [
        generate_prose(71).upper(),
        "short",
        generate_prose(0),
        generate_prose(72, 3000),
        generate_prose(72, 3000) + " more",
        text_with_secret,
    ]
    docs = documents(
        spark, [generate_prose(seed) for seed in range(60)] + injected_texts
    )
    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, "").write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        outputs[name] = sorted(docs.collect())

    assert [row.doc_id for row in outputs["quality_rules"]] == [
        *range(60),
        62,
        63,
        64,
        65,
    ]
    assert [row.doc_id for row in outputs["simhash_near_dedup"]] == [*range(60), 63, 65]
    *unchanged, redacted = outputs["secret_scan"]
    assert unchanged == outputs["simhash_near_dedup"][:-1]
    assert redacted.text == generate_prose(
        70
    ) + ' token = "[REDACTED]"' and redacted.n_chars == len(redacted.text)

    def count_words(rows: list, source_prefix: str = "") -> int:
        return sum(
            len(row.text.split())
            for row in rows
            if row.source.startswith(source_prefix)
        )

    mixed = outputs["source_mixing"]
    total_words = count_words(outputs["secret_scan"])
    assert set(mixed) <= set(outputs["secret_scan"])
    assert [
        count_words(mixed, f"s{n}") / total_words for n in range(3)
    ] == pytest.approx([1 / 6, 2 / 6, 3 / 6], abs=0.06)
    assert [row.doc_id for row in outputs["packing"] if row.start == 0] == [
        row.doc_id for row in mixed
    ]
