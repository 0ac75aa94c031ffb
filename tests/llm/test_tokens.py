"""Tests for the encoder, wavelet matrix, token shards and packing, checked against the tokenizers library."""

from __future__ import annotations

from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from streamlens.llm import tokens
from streamlens.llm.packing import pack_documents, write_buckets
from streamlens.llm.token_shards import write_token_shards
from streamlens.llm.tokens import Encoder, vocabulary_file
from streamlens.llm.wavelet import WaveletMatrix
from tests.llm.rows import (
    documents,
    make_edge_case_documents,
    edge_case_texts,
    generate_prose,
)

WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"
FRAGMENTS = [
    *" \n\t.,'!1A",
    "  ",
    "the",
    " of",
    "'s",
    "é",
    "\u0301",
    "\xa0",
    "\x1c",
    "\u2000",
    "\u200b",
]
FRAGMENTS += ["<|endoftext|>", "| \x00", "à", "\x85", "\u3000"]


@cache
def tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(vocabulary_file(name))


@cache
def encoder(name: str) -> Encoder:
    return Encoder(Path(vocabulary_file(name)).read_text(encoding="utf-8"), 7)


def reference_token_ids(name: str, text: str, end_id: int) -> list[int]:
    return [*tokenizer(name).encode(text, add_special_tokens=False).ids, end_id]


@pytest.mark.parametrize("name", [WORDS, BYTES])
@settings(deadline=None, max_examples=500)
@given(
    text=st.one_of(
        st.text(), st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join)
    )
)
def test_per_word_encoding_matches_reference_token_ids(name, text):
    assert encoder(name).encode(pa.array(["skipped", text])[1:])[
        0
    ].tolist() == reference_token_ids(name, text, 7)


def test_encoder_evicts_words_when_cache_is_full(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_BYTES", 2000)
    for text in (generate_prose(1), "two words"):
        assert encoder(BYTES).encode(pa.array([text]))[
            0
        ].tolist() == reference_token_ids(BYTES, text, 7)
    assert encoder(BYTES)._words.nbytes < 2000


def test_encoder_uses_full_text_when_tokens_cross_word_boundaries():
    cross_word_tokenizer = Tokenizer(
        models.BPE({"e": 0, " ": 1, "e ": 2}, [("e", " ")])
    )
    cross_word_tokenizer.pre_tokenizer = pre_tokenizers.Digits()
    assert Encoder(cross_word_tokenizer.to_str(), 9).encode(pa.array(["e e"]))[
        0
    ].tolist() == [2, 0, 9]


@pytest.mark.parametrize(
    ("length", "alphabet"), [(0, 5), (1, 1), (512, 2), (1500, 7), (3000, 200_000)]
)
def test_wavelet_matrix_access_rank_and_select_match_reference(length, alphabet):
    ids = np.random.default_rng(length).integers(0, alphabet, length).astype(np.uint32)
    original = WaveletMatrix.build(ids)
    matrix = WaveletMatrix.from_bytes(
        length, original.planes.tobytes(), original.directory.tobytes()
    )
    assert (
        matrix.decode().tolist()
        == matrix.access(np.arange(length)).tolist()
        == ids.tolist()
    )
    for token in {0, 1, alphabet, 1 << 30, *ids[:5].tolist()}:
        positions = np.flatnonzero(ids == token)
        assert [matrix.rank(token, end) for end in (length // 2, length)] == [
            sum(positions < length // 2),
            len(positions),
        ]
        assert (
            matrix.select(token, np.arange(len(positions))).tolist()
            == positions.tolist()
        )


def test_shards_round_trip_documents_and_support_token_queries(spark, tmp_path):
    docs, texts = make_edge_case_documents(
        spark, [generate_prose(seed) for seed in range(40)]
    )
    shards = write_token_shards(
        docs,
        str(tmp_path / "shards"),
        vocabulary_file(WORDS),
        end_id=1,
        shard_tokens=900,
    )
    expected, stream = [], []
    for doc_id, text in texts:
        expected.append((doc_id, len(stream), reference_token_ids(WORDS, text, 1)))
        stream += expected[-1][-1]
    rows = sorted(shards.documents().collect())
    assert [
        (row.doc_id, row.start, np.frombuffer(row.ids, "<u4").tolist()) for row in rows
    ] == expected
    assert len(list(tmp_path.glob("shards/*.zstd.parquet"))) > 12

    top_token = Counter(stream).most_common(1)[0][0]
    positions = [0, 899, 5000, len(stream) - 1]
    assert dict(shards.tokens_at([-1, *positions, len(stream)]).collect()) == {
        pos: stream[pos] for pos in positions
    }
    assert dict(shards.counts([1, top_token, 10**6]).collect()) == {
        n: stream.count(n) for n in (1, top_token, 10**6)
    }
    expected_occurrences = [
        (start + offset, doc_id, offset)
        for doc_id, start, ids in expected
        for offset, n in enumerate(ids)
        if n == top_token
    ]
    assert sorted(shards.occurrences(top_token).collect()) == expected_occurrences


def test_packing_splits_documents_into_power_of_two_sequences(spark, tmp_path):
    docs, texts = make_edge_case_documents(
        spark,
        [generate_prose(seed, 10 * seed) for seed in range(40)]
        + [" a" * 63, " a" * 127],
    )
    sequences = pack_documents(
        docs, vocabulary_file(BYTES), end_id=0, max_length=64, batch_tokens=128
    )
    rows, expected = sequences.collect(), []
    for doc_id, text in texts:
        ids = reference_token_ids(BYTES, text, 0)
        start = 0
        while start < len(ids):
            length = min(64, 2 ** ((len(ids) - start).bit_length() - 1))
            expected.append(
                (
                    doc_id,
                    start,
                    length,
                    np.array(ids[start : start + length], "<u4").tobytes(),
                    len(ids),
                )
            )
            start += length
    assert sorted(row[:5] for row in rows) == sorted(expected)
    assert len({row.sequence_id for row in rows}) == len(rows)
    assert [
        row.length for row in sorted(rows, key=lambda row: row.sequence_id)
    ] == sorted(row.length for row in rows)

    batches = defaultdict(list)
    for row in rows:
        batches[row.batch_id].append(row.length)
    assert all(
        len(set(lengths)) == 1 and sum(lengths) <= 128 for lengths in batches.values()
    )
    assert (
        max(
            Counter(
                lengths[0] for lengths in batches.values() if sum(lengths) < 128
            ).values()
        )
        <= 3
    )

    write_buckets(sequences, str(tmp_path / "buckets"))
    assert {path.name for path in tmp_path.glob("buckets/length=*")} == {
        f"length={2**power}" for power in range(7)
    }


def test_max_length_must_be_a_power_of_two(spark):
    with pytest.raises(ValueError, match="power of two"):
        pack_documents(
            documents(spark, edge_case_texts()[:1]),
            vocabulary_file(BYTES),
            end_id=0,
            max_length=1000,
        )
