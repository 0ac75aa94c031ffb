"""Tests for secret scanning. All credentials in this file are fake."""

from __future__ import annotations

import hashlib
import re

from hypothesis import given
from hypothesis import strategies as st

from streamlens.llm import queries
from streamlens.llm.secret_ledger import RULES, Rule, SecretLedger, redact
from streamlens.operators import skew
from tests.llm.rows import documents, make_edge_case_documents

HEX = "0123456789abcdef0123"
TEXTS = [
    f'😀 token = "{HEX}" and AKIA{"Q" * 16}',
    "PASSWORD:hunter2hunter2 Api_Key='short' paſſword=notmatchedatall",
    "token=secret =swallowed_by_the_short_match",
    f"AKIA{'Q' * 13} {HEX[:15]} https://bob:made-up-word@host.example/",
    "-----BEGIN RSA PRIVATE KEY-----\nTUFERS1VUA==\n-----END RSA PRIVATE KEY-----",
    f"ghp_{'Z' * 36} xoxb-{'Z' * 24} eyJ{'Z' * 9}.eyJ{'Z' * 9}.{'Z' * 16}",
]
FRAGMENTS = ["token", "AKIA", "=", " ", '"', "0123abcd", "QQQQQQQ", "é"]
BASELINE_RULES = [
    (
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
]


def find_baseline_spans(text: str, whole_match: bool = False) -> list[str]:
    matches = [
        (start, rule_index, f"{kind}:{start}:{end}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(BASELINE_RULES)
        for match in re.finditer(pattern, text, re.ASCII)
        if len(match[group]) >= min_length
        for start, end in [match.span(0 if whole_match else group)]
    ]
    return [span for *_, span in sorted(matches)]


@given(st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join))
def test_rules_match_greedily_then_drop_short_matches(text):
    spans = [
        f"{rule.kind}:{start}:{end}"
        for rule in RULES[:3]
        for start, end in rule.spans(text)
    ]
    assert sorted(spans) == sorted(find_baseline_spans(text))


def test_report_matches_baseline_scan(spark, tmp_path):
    docs, texts = make_edge_case_documents(spark, TEXTS + TEXTS[:1])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    rows = sorted(queries.secret_findings(spark, str(tmp_path)).collect())
    for row, (doc_id, text) in zip(rows, texts, strict=True):
        spans = find_baseline_spans(text, whole_match=True)
        counts = [
            sum(span.startswith(kind) for span in spans) for kind, *_ in BASELINE_RULES
        ]
        assert row[:5] == (
            doc_id,
            *counts,
            hashlib.sha256(",".join(spans).encode()).hexdigest(),
        )
        assert set(spans) <= set(row.spans.split(","))
    kinds = {
        span.split(":")[0] for row in rows for span in row.spans.split(",") if span
    }
    assert kinds == {rule.kind for rule in RULES}


def test_assignment_span_starts_at_key_and_min_length_applies_to_value(spark, tmp_path):
    documents(spark, [f'😀 Token = "{HEX}"', "password = eleven_long"]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    matched_row, short_value_row = sorted(
        queries.secret_findings(spark, str(tmp_path)).collect()
    )
    spans = "assign:2:31,hex:11:31"
    assert matched_row[1:] == (
        1,
        0,
        1,
        hashlib.sha256(spans.encode()).hexdigest(),
        spans,
    )
    assert short_value_row[1:] == (0, 0, 0, hashlib.sha256(b"").hexdigest(), "")


def test_incremental_scan_processes_only_new_blob_rule_pairs(
    spark, tmp_path, monkeypatch
):
    ledger_dir = str(tmp_path / "ledger")
    schema = "path string, revision int, text string"
    initial_df = spark.createDataFrame(
        [("a", 1, HEX), ("b", 1, HEX), (None, 1, "PIN 1234")], schema
    )
    updated_df = initial_df.union(
        spark.createDataFrame([("a", 2, "removed"), ("c", 1, HEX)], schema)
    )
    ledger = SecretLedger(spark, ledger_dir, RULES[:3])
    assert [
        ledger.scan(initial_df),
        ledger.scan(initial_df),
        ledger.scan(updated_df),
    ] == [2 * 3, 0, 1 * 3]

    monkeypatch.setattr(skew, "BROADCAST_BYTES", -1)
    new_rule_ledger = SecretLedger(
        spark, ledger_dir, [*RULES[:2], Rule("hex", "[0-9]{4,}")]
    )
    assert new_rule_ledger.scan(updated_df) == 3 * 1

    def collect_spans(secret_ledger: SecretLedger) -> dict:
        rows = secret_ledger.findings(updated_df, ["path", "revision"]).collect()
        return {
            row[:2]: [finding[1:] for finding in row.findings]
            for row in rows
            if row.findings
        }

    assert collect_spans(ledger) == {(path, 1): [(0, 20)] for path in "abc"}
    assert collect_spans(new_rule_ledger) == {
        (path, 1): [(0, 10), (16, 20)] for path in "abc"
    } | {(None, 1): [(4, 8)]}


def test_duplicate_ledger_entries_are_counted_once(spark, tmp_path):
    docs = documents(spark, TEXTS[:1])
    ledger = SecretLedger(spark, str(tmp_path / "ledger"))
    ledger.scan(docs)
    before = ledger.findings(docs, ["doc_id"]).collect()
    ledger.entries().write.parquet(str(tmp_path / "ledger"), mode="append")
    assert ledger.findings(docs, ["doc_id"]).collect() == before


def test_redaction_merges_overlapping_spans_and_preserves_clean_texts(spark, tmp_path):
    docs = documents(spark, [TEXTS[0], None, "plain"])
    ledger = SecretLedger(spark, str(tmp_path / "ledger"))
    ledger.scan(docs)
    texts = [
        row.text
        for row in sorted(redact(ledger.findings(docs, ["doc_id", "text"])).collect())
    ]
    assert texts == ['😀 token = "[REDACTED]" and [REDACTED]', None, "plain"]
