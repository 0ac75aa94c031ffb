"""Tests for quality rules: counts against a Python reference, verdicts against corrupted text and labels."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import avg, col, lit

from streamlens.llm import quality_rules
from streamlens.llm.corpus import WORD_PATTERN
from streamlens.llm.quality_rules import (
    Tolerance,
    jensen_shannon_distance,
    evaluate_quality,
)
from streamlens.operators import skew
from tests.llm.rows import COMMON, documents, make_edge_case_documents, generate_prose
from tests.test_skew import measure_shuffle_reads

# Deliberately corrupted prose: excess symbols, all caps, excess digits, and common words removed.
LOW_QUALITY_TEXTS = [
    generate_prose(41).replace(" ", "### "),
    generate_prose(42).upper(),
    re.sub(r"\w{5,}", lambda match: str(10**6 + match.start()), generate_prose(43)),
    " ".join(word for word in generate_prose(44, 400).split() if word not in COMMON),
]


def reference_counts(text: str) -> tuple:
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    num_repeated = len(
        {
            start + n
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for n in range(3)
        }
    )
    counts = (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
    )
    return (
        *counts,
        num_repeated,
        len(words) < 50 or 100 * num_repeated > 50 * len(words),
    )


def test_counts_match_reference_and_only_low_quality_texts_are_rejected(spark):
    half_repeated = "x " * 50 + " ".join(map(str, range(50)))
    boundary_texts = [
        half_repeated,
        "x " + half_repeated,
        generate_prose(45, 50),
        generate_prose(45, 50).partition(" ")[2],
    ]
    docs, texts = make_edge_case_documents(
        spark,
        [generate_prose(seed, 60 + 20 * seed) for seed in range(40)]
        + LOW_QUALITY_TEXTS
        + boundary_texts,
    )
    result = evaluate_quality(docs)
    rows = result.collect()
    assert sorted(row[:7] for row in rows) == sorted(
        (doc_id, *reference_counts(text)) for doc_id, text in texts
    )
    verdicts = {row.doc_id: (row.base_failed, row.kept) for row in rows}
    assert [verdicts[doc_id] for doc_id in range(44)] == [(False, True)] * 40 + [
        (False, False)
    ] * 4
    assert not any(row.kept for row in rows if row.base_failed)
    # A language with too few documents has no reference distribution.
    assert {row[-3:] for row in rows if row.doc_id == 1000} == {(True, None, None)}


def test_low_quality_duplicates_do_not_dominate_reference_distribution(spark):
    rows = evaluate_quality(
        documents(
            spark,
            [generate_prose(seed) for seed in range(30)] + LOW_QUALITY_TEXTS[:1] * 60,
        )
    ).collect()
    assert sorted(row.doc_id for row in rows if row.kept) == list(range(30))


# Synthetic texts: a list of rare words, a repetitive list, and clean prose.
@pytest.mark.parametrize(
    "copied",
    [
        " ".join(
            random.Random(1).choices(
                [f"item{letter}" for letter in "abcdefghijklmnopqrst"], k=600
            )
        ),
        " ".join([f"spam{letter}" for letter in "abcdefghijklmnopqrst"] * 30),
        generate_prose(50),
    ],
    ids=["junk", "base_failed", "clean"],
)
def test_verdicts_are_unchanged_when_a_third_of_rows_are_duplicates(spark, copied):
    texts = [generate_prose(seed) for seed in range(35)] + LOW_QUALITY_TEXTS + [copied]
    baseline = sorted(evaluate_quality(documents(spark, texts)).collect())
    duplicate_id_rows = [(1000, copied, "en", "s0", 1)] * 7
    with_duplicates = sorted(
        evaluate_quality(
            documents(spark, texts + [copied] * 13, *duplicate_id_rows)
        ).collect()
    )
    assert [row.kept for row in with_duplicates[:39]] == [True] * 35 + [False] * 4
    assert (
        with_duplicates[:40] == baseline
        and [row[1:] for row in with_duplicates[40:]] == [baseline[-1][1:]] * 20
    )


def test_common_word_list_size_adapts_to_language(spark):
    # A synthetic language whose 200 common words share the same low frequency, plus one text without them.
    rng = random.Random(2)
    common_words = [f"word{n}" for n in range(200)]

    def generate_text(common_fraction: float) -> str:
        rare_words = (
            f"{''.join(rng.choices('abcdefghij', k=4))}{rng.randrange(200)}"
            for _ in range(500)
        )
        return " ".join(
            rng.choice(common_words) if rng.random() < common_fraction else word
            for word in rare_words
        )

    rows = evaluate_quality(
        documents(spark, [generate_text(0.45) for _ in range(40)] + [generate_text(0)])
    ).collect()
    assert sorted(row.doc_id for row in rows if row.kept) == list(range(40))


def test_rare_words_are_not_shuffled_individually(spark):
    # Synthetic texts that alternate common words with words that occur only once in the corpus.
    rng = random.Random(3)
    num_docs = 200
    rare_per_doc = 2000
    texts = [
        " ".join(
            f"{rng.choice(COMMON)} w{doc_id:03}x{n:04}" for n in range(rare_per_doc)
        )
        for doc_id in range(num_docs)
    ]
    rows = []
    shuffle_reads = measure_shuffle_reads(
        spark, lambda: rows.extend(evaluate_quality(documents(spark, texts)).collect())
    )
    assert sum(shuffle_reads) < num_docs * rare_per_doc / 4
    assert [row.kept for row in rows] == [True] * num_docs


@pytest.fixture(scope="module")
def judged_by_all_words(spark):
    """Return edge-case rows plus two synthetic languages, along with their baseline verdicts.

    The baseline uses a single hash bucket, so every word is counted.
    """
    rng = random.Random(4)

    def make_language_rows(lang: str, vocab_size: int) -> list[tuple]:
        return [
            (
                n,
                " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(300)),
                lang,
                "s0",
                1,
            )
            for n in range(15)
        ]

    edge_case_docs, _ = make_edge_case_documents(
        spark,
        [generate_prose(seed) for seed in range(20)]
        + LOW_QUALITY_TEXTS
        + [generate_prose(0)] * 3,
    )
    # One language needs many common words; the other's shared words never reach the coverage threshold.
    # Document IDs are not unique.
    docs = edge_case_docs.unionByName(
        documents(
            spark, [], *make_language_rows("qa", 400), *make_language_rows("qb", 50_000)
        ),
        True,
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(quality_rules, "_SLOTS", 1)
        return docs, Counter(evaluate_quality(docs).collect())


@pytest.mark.parametrize(
    ("module", "limit", "value"),
    [
        (quality_rules, "_CEILING_RANK", 200),
        (quality_rules, "_MAX_BUSY_SLOTS", 0),
        (skew, "BROADCAST_BYTES", -1),
    ],
)
def test_verdicts_match_full_word_count_baseline(
    judged_by_all_words, monkeypatch, module, limit, value
):
    docs, expected = judged_by_all_words
    monkeypatch.setattr(module, limit, value)
    assert Counter(evaluate_quality(docs).collect()) == expected


def test_short_texts_without_common_words_are_rejected(spark):
    # Synthetic prose with its common words deliberately removed.
    rare_words = [
        word
        for word in generate_prose(60, 2000).split()
        if word.lower().strip(".") not in COMMON
    ]
    lengths = range(50, 131, 10)
    clean = [generate_prose(seed) for seed in range(40)] + [
        generate_prose(100 + length, length) for length in lengths
    ]
    stripped = [
        " ".join(rare_words[130 * n :][:length]) for n, length in enumerate(lengths)
    ]
    rows = sorted(evaluate_quality(documents(spark, clean + stripped)).collect())
    assert not any(row.base_failed for row in rows)
    assert [row.kept for row in rows] == [True] * len(clean) + [False] * len(stripped)


def test_histogram_checks_are_skipped_below_min_length(spark):
    docs = documents(
        spark, [generate_prose(seed) for seed in range(30)] + LOW_QUALITY_TEXTS
    )
    tolerance = Tolerance(0.2, min_length=10_000)
    assert all(
        row.kept
        for row in evaluate_quality(
            docs, characters=tolerance, vocabulary=tolerance
        ).collect()
    )


def test_jensen_shannon_distance_matches_known_values(spark):
    pairs = [
        ([0.5, 0.5, 0.0], [0.5, 0.5, 0.0]),
        ([1.0, 0.0], [0.0, 1.0]),
        ([1.0, 0.0], [0.5, 0.5]),
    ]
    distances = (
        spark.range(1)
        .select(*[jensen_shannon_distance(lit(p), lit(q)) for p, q in pairs])
        .first()
    )
    assert list(distances) == pytest.approx([0, 1, 0.5579230])


def test_verdicts_agree_with_labels(spark, sample):
    verdicts = evaluate_quality(
        spark.read.parquet(f"{sample}/documents.parquet")
    ).filter(~col("base_failed"))
    labelled_df = verdicts.join(
        spark.read.parquet(f"{sample}/labels.parquet"), "doc_id"
    )
    keep_rates = dict(
        labelled_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert keep_rates[1] > 0.99 and keep_rates[0] < 0.1
