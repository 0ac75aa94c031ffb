"""Tests for URL rules and for the classifier on held-out URLs. All URLs are synthetic."""

from __future__ import annotations

import random

import pytest

from streamlens.llm.queries import URL_RULES
from streamlens.llm.url_examples import starter_classifier
from streamlens.llm.url_filter import classify_urls, train_url_classifier
from tests.llm.rows import SYLLABLES, with_conflicting_columns

PAGES = "page_id bigint, url string"
LABELLED = "url string, verdict string"
CASES = {
    "https://A.Example.COM/en/x?q=/de/#f": (
        "a.example.com",
        "/en/x",
        "example.com/en/",
        "block",
    ),
    "http://www.example.com/en/": (
        "www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "x://net/es/a\nb": ("net", "/es/a\nb", "net/es/", "block"),
    "http://example.com?to=http://net/es/": ("example.com", "", None, None),
    "http://example.com:80/en/": ("example.com:80", "/en/", None, None),
    "http://İ.net/es": ("İ.net", "/es", None, None),
    "http://a.org/" + "é" * 100_000: ("a.org", "/" + "é" * 100_000, None, None),
    "example.com/en/": ("", "", None, None),
    "": ("", "", None, None),
    None: ("", "", None, None),
}


def labelled_urls(seed: int, count: int) -> list[tuple[str, str]]:
    """Generate (url, verdict) pairs, blocking URLs with "casino" in the host or "warez" in the path.

    Neither keyword affects the label when it appears in the other URL component.
    """
    rng, rows = random.Random(seed), []
    for _ in range(count):
        host = rng.choice(["casino", "news", "warez", "shop"])
        path = rng.choice(["casino", "docs", "warez", "blog"])
        url = f"https://{rng.choice(SYLLABLES)}{host}{rng.randrange(99)}.example/{path}/{rng.randrange(10**6)}"
        rows.append((url, "block" if host == "casino" or path == "warez" else "allow"))
    return rows


@pytest.fixture(scope="module")
def classifier(spark):
    labelled_df = spark.createDataFrame(
        [*labelled_urls(1, 900), (None, "allow"), ("a://b/", None)], LABELLED
    )
    return train_url_classifier(labelled_df, max_examples=500)


def test_classifier_is_accurate_on_held_out_urls(spark, classifier):
    urls, verdicts = zip(*labelled_urls(2, 500))
    rows = sorted(
        classify_urls(
            spark.createDataFrame(list(enumerate(urls)), PAGES), [], classifier
        ).collect()
    )
    assert sum(row.verdict == verdict for row, verdict in zip(rows, verdicts)) >= 490


def test_starter_classifier_blocks_suspicious_urls_and_allows_unknown_ones(spark):
    expected = {
        "https://lucky-casino.test/bonus": "block",
        "http://www.pokerpalace.test/": "block",
        "https://files.test/torrent/4411": "block",
        "https://buy-viagra.test/order.php": "block",
        "https://payday-advance.test/apply": "block",
        "https://birdwatchers.test/spring/arrivals.html": "allow",
        "https://www.stadtwerke.test/de/kontakt": "allow",
        "https://heart-specialist.test/appointments": "allow",
        "https://qzxv.test/": "allow",
        None: "allow",
    }
    pages = spark.createDataFrame(list(enumerate(expected)), PAGES)
    rows = classify_urls(pages, [], starter_classifier(spark)).collect()
    assert {row.url: row.verdict for row in rows} == expected


def test_longest_matching_rule_applies_with_classifier_fallback(spark, classifier):
    pages = with_conflicting_columns(
        spark.createDataFrame(
            [*enumerate(CASES), *enumerate(CASES), (None, None)], PAGES
        )
    )
    rows = classify_urls(pages, URL_RULES, classifier).collect()
    assert len(rows) == 2 * len(CASES) + 1
    for row in rows:
        *expected_fields, verdict = CASES[row.url]
        assert [row.host, row.path, row.rule] == expected_fields
        assert row.verdict == (
            verdict or ("block" if row.block_chance > 0.5 else "allow")
        )


@pytest.mark.parametrize(
    ("examples", "verdict"), [([], "allow"), ([("a://b/", "block")], "block")]
)
def test_empty_or_single_class_training_data_gives_constant_verdict(
    spark, examples, verdict
):
    constant_classifier = train_url_classifier(
        spark.createDataFrame(examples, LABELLED)
    )
    assert (
        classify_urls(
            spark.createDataFrame([(1, "a://c/")], PAGES), [], constant_classifier
        )
        .first()
        .verdict
        == verdict
    )
