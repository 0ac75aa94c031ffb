"""Tests for importance weights and Gumbel top-k sampling."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, when

from streamlens.llm.importance import (
    fit_log_ratios,
    hashed_ngrams,
    labelled_examples,
    ngram_counts,
    resample,
)
from tests.llm.rows import documents, make_edge_case_documents


def test_ngram_counts_include_all_unigrams_and_bigrams(spark):
    texts = ["a b, a b", None, "", "é", "a b, a b"]
    counts = ngram_counts(documents(spark, texts), 1 << 12)
    assert counts.sum() == 2 * (5 + 4) + 1 and sorted(counts[counts > 0]) == [
        1,
        2,
        2,
        2,
        4,
        4,
        4,
    ]


def test_documents_are_sampled_in_proportion_to_weight(spark):
    log_ratios = np.zeros(1024)
    log_ratios[hashed_ngrams(b"heavy", 1024)] = np.log(3)
    docs = spark.range(40_000).select(
        col("id").alias("doc_id"), when(col("id") % 2 == 0, "heavy").alias("text")
    )
    sampled_ids = [
        row.doc_id for row in resample(docs, log_ratios, 1000).filter("kept").collect()
    ]
    assert len(sampled_ids) == 1000 and sum(
        doc_id % 2 == 0 for doc_id in sampled_ids
    ) == pytest.approx(750, abs=45)
    assert set(sampled_ids) == {
        row.doc_id
        for row in resample(docs.repartition(3), log_ratios, 1000)
        .filter("kept")
        .collect()
    }


def test_edge_case_rows_get_full_text_weights_and_unique_ranks(spark):
    docs, texts = make_edge_case_documents(spark, [])
    log_ratios = fit_log_ratios(docs, docs.filter("doc_id = 1000"), buckets=512)
    rows = resample(docs, log_ratios, 5).collect()
    expected = sorted(
        (doc_id, log_ratios[hashed_ngrams(text.encode(), 512)].sum())
        for doc_id, text in texts
    )
    assert sorted(row[:2] for row in rows) == expected
    assert sorted(row[2:] for row in rows) == [
        (rank, rank <= 5) for rank in range(1, len(texts) + 1)
    ]
    assert fit_log_ratios(docs, docs.limit(0), buckets=512) == pytest.approx(0)


def test_resampling_selects_high_quality_held_out_documents(spark, large_sample):
    docs, labels = (
        spark.read.parquet(f"{large_sample}/{name}.parquet")
        for name in ("documents", "labels")
    )
    is_held_out = col("doc_id") % 2 == 0
    target_df = labelled_examples(
        docs, labels.filter(~is_held_out & (col("quality") == 1)), max_examples=1000
    )
    assert target_df.count() == 1000
    sample_df = resample(
        docs, fit_log_ratios(docs, target_df), int(0.86 * docs.count())
    )
    sample_df = sample_df.join(labels.filter(is_held_out), "doc_id")
    keep_rates = dict(
        sample_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert keep_rates[1] > 0.96 and keep_rates[0] < 0.25
