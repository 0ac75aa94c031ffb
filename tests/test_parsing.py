"""Test parsing of log lines, post text and feed messages. The malformed inputs are synthetic."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, unix_seconds

from streamlens.functions.access_log import referrer_host, status_class
from streamlens.operators import parsing, posts
from tests.tables import (
    START,
    epoch_micros_at,
    make_input_df,
    log_line,
    log_rows,
    post_rows,
)

REFERENCE_LOG_PATTERN = re.compile(
    r'(\S+) (\S+) (\S+) \[[^\]]+\] "([^"]*)" (\d{3}) (\d+|-) "([^"]*)" "([^"]*)"',
    re.ASCII,
)


def make_log_df(spark, lines):
    return make_input_df(spark, "access_log", log_rows([(0, line) for line in lines]))


@st.composite
def confusing_lines(draw):
    word = st.text('a"[]é', min_size=1, max_size=3)
    phrase = st.text("a []\n😀", max_size=5)
    fields = {
        "ip": draw(word),
        "user": draw(word),
        "logged": draw(st.text('a" [', max_size=4)),
    }
    line = log_line(
        **fields, request=draw(phrase), referrer=draw(phrase), agent=draw(phrase)
    )
    position = draw(st.integers(0, len(line)))
    return (
        line[:position]
        + draw(st.sampled_from(["", "", "", '"', " ", "\n", "\v", "٣"]))
        + line[position:]
    )


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(lines=st.lists(confusing_lines(), min_size=30, max_size=60))
def test_parsed_fields_match_reference_regex(spark, lines):
    for row in parsing.parse_lines(make_log_df(spark, lines)).collect():
        match = REFERENCE_LOG_PATTERN.fullmatch(row.line)
        fields = (
            row.ip,
            row.ident,
            row.auth_user,
            row.request,
            row.status,
            row.bytes,
            row.referrer,
            row.agent,
        )
        assert row.matched == bool(match)
        if match:
            assert tuple(map(str, fields)) == match.groups()
        else:
            assert set(fields) == {None}


def test_lenient_and_strict_urls(spark):
    cases = {
        "GET /a HTTP/1.1": ("/a", "/a"),
        "GET /a HTTP/1.1  ": ("/a", "/a"),
        "GET /a": ("/a", "[error]"),
        "GET  /a": ("", ""),
        "GET ": ("[error]", "[error]"),
        "-": ("[error]", "[error]"),
    }
    lines = parsing.well_formed_lines(
        make_log_df(spark, [log_line(request=request) for request in cases])
    )
    assert {
        row.request: (row.url, row.strict_url)
        for row in parsing.with_request_parts(lines).collect()
    } == cases


def test_event_times(spark):
    cases = {
        "28/Feb/2025:18:00:00 -0500": START,
        "01/Mar/2025:04:30:01 +0530": START + 1,
        "29/Feb/2025:00:00:00 +0000": None,
        "28/Feb/2025:24:00:00 +0000": None,
        "28/Feb/2025:23:00:60 +0000": None,
        "28/Foo/2025:23:00:00 +0000": None,
        "1/Mar/2025:00:00:00 +0000": None,
        "28/Feb/2025:23:00:00 +00:00": None,
    }
    lines = parsing.with_event_time(
        parsing.parse_lines(make_log_df(spark, [log_line(time) for time in cases]))
    )
    expected = [(True, epoch_seconds) for epoch_seconds in cases.values()]
    assert lines.select("matched", unix_seconds("event_ts")).collect() == expected


def test_status_classes(spark):
    cases = {200: "Success", 299: "Success", 500: "Failure", 599: "Failure"}
    cases |= dict.fromkeys([199, 404, 600, None], "Other")
    statuses = spark.createDataFrame([(status,) for status in cases], "status int")
    assert (
        dict(statuses.select("status", status_class(col("status"))).collect()) == cases
    )


def test_referrer_hosts(spark):
    cases = {
        "HTTPS://Ex.TEST:8/a": "ex.test",
        "x://ÉA?b://c": "Éa",
        "file:///a://b": "",
        "ex.test/a": "",
        "-": "",
    }
    referrers = spark.createDataFrame(
        [(referrer,) for referrer in cases], "referrer string"
    )
    assert (
        dict(referrers.select("referrer", referrer_host(col("referrer"))).collect())
        == cases
    )


def test_malformed_lines_become_placeholder_records(spark):
    records = parsing.request_records(
        make_log_df(spark, ["garbage", None, log_line(agent="")])
    )
    assert records.collect() == [
        ("error", 0, "error"),
        ("error", 0, "error"),
        ("/", 200, ""),
    ]


def test_tokens_split_at_spaces_only_and_count_utf16_units(spark):
    texts = make_input_df(
        spark,
        "posts",
        post_rows([(0, " #  four five! abc😀 ab😀 éééé a\n#b "), (0, None), (0, " ")]),
    )
    assert posts.tokenize(texts).select(
        "token_no", "token", "units", "kind"
    ).collect() == [
        (1, "#", 1, "hashtag"),
        (2, "four", 4, "short"),
        (3, "five!", 5, "word"),
        (4, "abc😀", 5, "word"),
        (5, "ab😀", 4, "short"),
        (6, "éééé", 4, "short"),
        (7, "a\n#b", 4, "short"),
    ]


def test_decode_feed_classifies_messages(spark):
    cases = {
        "\r\n": ("blank", None),
        '{"id":1} trailing': ("broken", None),
        '{"id":1},{"_seal":0}] trailing': ("broken", None),
        '{"id":1,}': ("broken", None),
        '{"id":01}': ("broken", None),
        '{"id":1,"score":NaN}': ("broken", None),
        '{"id":1.0}': ("unknown", None),
        '{"ID":1}': ("unknown", None),
        '{"id":9223372036854775807}': ("post", 9223372036854775807),
        '{"id":1,"delete":{"id":2}}': ("post", 1),
        '{"id":"1","delete":{"id":2}}': ("delete", 2),
        '{"limit":{"missed":0}}': ("limit", None),
    }
    messages = make_input_df(
        spark,
        "post_feed",
        [(seq, epoch_micros_at(0), payload) for seq, payload in enumerate(cases)],
    )
    assert {
        row.payload: (row.kind, row.post_id)
        for row in parsing.decode_feed(messages).collect()
    } == cases
