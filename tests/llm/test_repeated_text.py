"""Tests for exact substring deduplication, checked against a brute-force reference."""

from __future__ import annotations

import random
import re
from itertools import groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from streamlens.llm.prefix_free import PrefixFreeParser
from streamlens.llm.repeated_text import remove_repeated_text
from tests.llm.rows import documents, make_edge_case_documents, generate_prose


def brute_force(texts: list[tuple[int, str]], length: int) -> list[tuple]:
    seen, rows = set(), []
    for doc_id, data in sorted((doc_id, text.encode()) for doc_id, text in texts):
        duplicate_mask = [False] * len(data)
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                duplicate_mask[start : start + length] = [True] * length
            seen.add(data[start : start + length])
        runs = [
            list(run)
            for is_duplicate, run in groupby(
                range(len(data)), duplicate_mask.__getitem__
            )
            if is_duplicate
        ]
        deduplicated = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        rows.append(
            (doc_id, len(data), [(run[0], run[-1] + 1) for run in runs], deduplicated)
        )
    return sorted(rows)


@settings(deadline=None)
@given(
    st.lists(
        st.one_of(st.binary(max_size=300), st.text("ab", max_size=300).map(str.encode))
    ),
    st.integers(16, 140),
)
def test_every_substring_starts_in_exactly_one_phrase(texts, length):
    parser = PrefixFreeParser(length)
    data, bounds = parser.lay_out(texts)
    start_offsets = [
        start
        for phrases in parser.parse(data, bounds)
        for origin, low, high in zip(phrases.origin, phrases.low, phrases.high)
        for start in range(origin + max(low, 0), origin + high)
    ]
    assert start_offsets == [
        start
        for first, end in zip(bounds, bounds[1:])
        for start in range(first, end - length + 1)
    ]


@pytest.mark.parametrize("spreading", [{}, {"block_bytes": 9000, "trigger_rows": 3}])
def test_removes_exactly_the_repeated_bytes(spark, spreading):
    passage = generate_prose(50, 100)
    texts = [
        generate_prose(seed, 30)
        + passage[seed : seed + 90 + 2 * seed]
        + generate_prose(100 + seed, 20)
        for seed in range(30)
    ]
    texts += [
        passage,
        passage,
        passage[:99],
        passage[:100],
        passage[:100] + "é" + passage[100:],
        "😀" * 60,
    ]
    texts += [
        generate_prose(60)[:60],
        generate_prose(60)[60:120],
        generate_prose(60)[:120],
        passage[200:300] + passage[:100],
        generate_prose(99, 30_000),
    ]
    docs, texts = make_edge_case_documents(spark, texts)
    assert sorted(remove_repeated_text(docs, **spreading).collect()) == brute_force(
        texts, 100
    )


@pytest.mark.parametrize("length", [16, 21, 150])
def test_highly_repetitive_text_matches_reference_at_custom_lengths(spark, length):
    rng = random.Random(length)
    parts = ["".join(rng.choices("ab", k=length // 3)) for _ in range(5)]
    texts = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(40)]
    result = remove_repeated_text(
        documents(spark, texts), length=length, trigger_rows=12
    )
    assert sorted(result.collect()) == brute_force(list(enumerate(texts)), length)


def test_text_column_is_shuffled_once(spark, sample):
    result = remove_repeated_text(spark.read.parquet(f"{sample}/documents.parquet"))
    result.collect()
    plan = (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
    assert (
        len(re.findall(r"FileScan parquet \S*text#", plan)) == 1
        and plan.count("Window ") == 1
    )
