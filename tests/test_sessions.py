"""Test session boundaries, clickstreams, snapshots and funnels."""

from __future__ import annotations

import itertools

from streamlens.operators import navigation, sessions
from tests.tables import START, make_input_df, log_line, log_rows


def make_lines_df(spark, lines):
    return sessions.lines_with_placeholders(
        make_input_df(spark, "access_log", log_rows(lines))
    )


def test_gap_equal_to_timeout_does_not_split_session(spark):
    lines = make_lines_df(
        spark, [(second, log_line()) for second in (0, 1800, 3600.000001)]
    )
    assert [
        row.session_length
        for row in sessions.sessionize(lines).orderBy("first_ts").collect()
    ] == [2, 1]


def test_clickstream_keeps_first_ten_urls_across_partitions(spark):
    lines = make_lines_df(
        spark, [(n // 25, log_line(request=f"GET /{n} HTTP/1.1")) for n in range(60)]
    ).repartition(23)
    (session,) = sessions.sessionize(lines).collect()
    assert (session.session_length, session.clickstream) == (
        60,
        [f"/{n}" for n in range(10)],
    )


def test_status_counts_for_valid_and_placeholder_sessions(spark):
    lines = make_lines_df(
        spark,
        [
            *[(0, log_line(status=status)) for status in (200, 500, 404)],
            (0, "garbage"),
            (0, None),
        ],
    )
    sql = "SELECT ip, session_length, statuses.* FROM sessionData"
    result = sessions.query_sessions(sessions.sessionize(lines), sql)
    assert sorted(result.collect()) == [("10.0.0.1", 3, 1, 1, 1), ("error", 2, 0, 0, 0)]


def test_snapshot_includes_idle_sessions_until_expiry(spark):
    lines = make_lines_df(spark, [(0, log_line(ip="A")), (1000, log_line(ip="B"))])
    live_ips = {
        as_of: sorted(
            row.ip for row in sessions.live_sessions_at(lines, START + as_of).collect()
        )
        for as_of in (1000, 1800, 1801)
    }
    assert live_ips == {1000: ["A"], 1800: ["A", "B"], 1801: ["B"]}


def test_funnel_depth_across_visit_orders_and_intervals(spark):
    pages, rows, expected = ["/a", "/b", "/c"], [], {}
    for visits, interval in itertools.product(
        itertools.product([*pages, "/x"], repeat=5), (0, 4, 60)
    ):
        case_id, remaining = f"{''.join(visits)}+{interval}", iter(visits)
        expected[case_id] = sum(page in remaining for page in pages)
        requests = [
            (n * interval, log_line(ip=case_id, request=f"GET {url}"))
            for n, url in enumerate(visits)
        ]
        rows += log_rows(requests, site=case_id)
    lines = sessions.lines_with_placeholders(make_input_df(spark, "access_log", rows))
    assert (
        dict(navigation.funnel_depths(lines, pages).select("site", "depth").collect())
        == expected
    )
