"""Validate sliding-window counts and rankings against a brute-force reference implementation."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import timestamp_seconds

from streamlens.operators.ranking import full_ranking, rank_panes, sliding_top_k
from streamlens.operators.windows import explode_ticks, pane_counts, sliding_count

WINDOW_CONFIGS = [(4, 1), (60, 5), (70, 1)]
EVENTS = st.lists(
    st.tuples(st.integers(-100, 200), st.sampled_from("aaaabbbccdefgh～😀")),
    min_size=40,
    max_size=150,
)
fast_hypothesis_settings = settings(
    max_examples=3, deadline=None, derandomize=True, database=None
)


def make_events_df(spark, events):
    df = spark.createDataFrame(events, "second bigint, key string")
    return df.select(timestamp_seconds("second").alias("arrival_ts"), "key")


def reference_ranking(events, size, slide):
    windows = defaultdict(Counter)
    for second, key in events:
        for tick in range(second + 1, second + size + 1):
            if tick % slide == 0:
                windows[tick][key] += 1
    return [
        (tick, rank, key, counts[key])
        for tick, counts in sorted(windows.items())
        for rank, key in enumerate(
            sorted(counts, key=lambda key: (-counts[key], key)), start=1
        )
    ]


@pytest.mark.parametrize(("size", "slide"), WINDOW_CONFIGS)
@fast_hypothesis_settings
@given(events=EVENTS)
def test_counts_and_full_ranking_match_reference(spark, size, slide, events):
    ranked = full_ranking(
        sliding_count(make_events_df(spark, events), ["key"], size, slide),
        ["tick"],
        "key",
    )
    assert sorted(
        ranked.select("tick", "rank", "key", "n").collect()
    ) == reference_ranking(events, size, slide)


@pytest.mark.parametrize(("size", "slide"), WINDOW_CONFIGS)
@fast_hypothesis_settings
@given(events=EVENTS, k=st.integers(1, 4), clipped=st.booleans())
def test_candidate_pruning_preserves_top_k(spark, size, slide, events, k, clipped):
    ticks = range(-35, 120, slide) if clipped else None
    panes = pane_counts(make_events_df(spark, events), ["key"], slide)
    expected = [
        row
        for row in reference_ranking(events, size, slide)
        if row[1] <= k and (not clipped or row[0] in ticks)
    ]
    assert (
        sorted(
            rank_panes(panes, "key", size=size, slide=slide, k=k, ticks=ticks).collect()
        )
        == expected
    )


def test_event_is_counted_in_next_300_windows_without_trailing_zero(spark):
    assert sorted(
        sliding_count(make_events_df(spark, [(0, "a"), (None, "a")]), ["key"]).collect()
    ) == [(tick, "a", 1) for tick in range(1, 301)]


def test_ties_are_broken_by_ascending_key(spark):
    ranked = sliding_top_k(
        make_events_df(spark, [(299, key) for key in "lkjihgfedcba"]), "key"
    )
    assert {(row.rank, row.key) for row in ranked.collect()} == set(
        enumerate("abcdefghij", start=1)
    )


def test_explode_ticks_has_no_gaps_between_chunks(spark):
    ticks = explode_ticks(spark.range(1), range(-20, 95, 10), chunk=5)
    assert [row.tick for row in ticks.collect()] == list(range(-20, 95, 10))


def test_window_size_must_be_multiple_of_slide(spark):
    with pytest.raises(ValueError, match="multiple"):
        sliding_count(make_events_df(spark, []), ["key"], size=300, slide=7)
