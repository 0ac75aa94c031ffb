"""Tests that approximate reports stay within their documented error bounds."""

from __future__ import annotations

import math

import numpy as np
import pytest

from streamlens.plans import logs, posts, sessions, streams
from tests.compare import assert_distinct_estimates, exact_window_visitors, sql_rows


@pytest.fixture(params=["awkward", "large_sample"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_window_visitors(spark, folder):
    assert_distinct_estimates(
        streams.approx_window_visitors(spark, folder), exact_window_visitors(folder)
    )


def test_visitor_rollup_does_not_double_count(spark, folder):
    exact_sql = """-- uses: log_lines
        SELECT scope, name, count(DISTINCT (site, second // 3600)), count(DISTINCT ip)
        FROM (SELECT *, unnest(['site', 'tenant', 'all']) AS scope,
                     unnest([site, coalesce(tenant, '(none)'), 'all']) AS name
              FROM log_lines LEFT JOIN sites USING (site) WHERE matched)
        GROUP BY scope, name"""
    assert_distinct_estimates(
        logs.visitor_summary_rollup(spark, folder), sql_rows(folder, exact_sql)
    )


def test_hashtag_reach(spark, folder):
    exact_sql = """-- uses: first_tokens
        SELECT token, count(*), count(DISTINCT author_id) FROM first_tokens WHERE token[1] = '#' GROUP BY token"""
    assert_distinct_estimates(
        posts.approx_hashtag_reach(spark, folder), sql_rows(folder, exact_sql)
    )


def test_heavy_terms(spark, folder):
    counts_sql = """-- uses: token_rows
        SELECT second // 3600 * 3600 AS hour, kind, token, count(*),
               sum(count(*)) OVER (PARTITION BY hour, kind)::BIGINT
        FROM token_rows WHERE kind <> 'short' GROUP BY hour, kind, token"""
    exact_counts = {row[:3]: row[3:] for row in sql_rows(folder, counts_sql)}
    estimates = {
        tuple(row[:3]): row for row in posts.approx_heavy_terms(spark, folder).collect()
    }
    assert {
        key for key, (n, total) in exact_counts.items() if n >= 0.005 * total
    } <= set(estimates)
    for key, row in estimates.items():
        n, total = exact_counts[key]
        assert (
            row.total == total
            and n >= 0.004 * total
            and abs(row.n - n) <= 0.001 * total
        )


def test_delay_quantiles(spark, folder):
    delays_sql = """-- uses: log_lines
        SELECT site, second // 3600 * 3600, list_sort(list(floor((arrived - logged) / 1000)::BIGINT))
        FROM log_lines WHERE logged IS NOT NULL GROUP BY ALL"""
    exact_delays = {row[:2]: row[2] for row in sql_rows(folder, delays_sql)}
    rows = logs.approx_delay_quantiles(spark, folder).collect()
    assert len(rows) == len(exact_delays)
    for row in rows:
        sorted_delays = exact_delays[row.site, row.hour_start]
        assert row.n == len(sorted_delays)
        for quantile, estimate in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
            min_rank = max(1, math.floor((quantile - 0.005) * row.n))
            max_rank = min(row.n, math.ceil((quantile + 0.005) * row.n))
            assert (
                sorted_delays[min_rank - 1] <= estimate <= sorted_delays[max_rank - 1]
            )


def test_url_importance_matches_converged_page_rank(spark, folder):
    urls = [
        url
        for (url,) in sql_rows(
            folder,
            "-- uses: log_lines\nSELECT DISTINCT url FROM log_lines WHERE matched",
        )
    ]
    url_to_index = {url: index for index, url in enumerate(urls)}
    transitions = sql_rows(
        folder, "-- uses: session_steps\nSELECT from_url, to_url FROM session_steps"
    )
    sources, targets = np.array(
        [(url_to_index[source], url_to_index[target]) for source, target in transitions]
    ).T
    out_degrees = np.bincount(sources)[sources]
    expected = np.full(len(urls), 1 / len(urls))
    for _ in range(300):
        contributions = np.bincount(
            targets, 0.85 * expected[sources] / out_degrees, len(urls)
        )
        expected = contributions + (1 - contributions.sum()) / len(urls)

    scores = dict(sessions.url_importance(spark, folder).collect())
    assert len(scores) == len(urls) and sum(scores.values()) == pytest.approx(1)
    np.testing.assert_allclose([scores[url] for url in urls], expected, rtol=1e-3)
