"""Validate each report against its SQL definition."""

from __future__ import annotations

import re

import pytest

from streamlens.catalog import REPORTS
from streamlens.plans import streams
from streamlens.plans.definitions import list_defined_reports
from tests.compare import assert_matches_definition
from tests.tables import epoch_micros_at, log_line, log_rows, write_tables

BATCH_REPORTS = [name for name in list_defined_reports() if not hasattr(streams, name)]


@pytest.mark.parametrize("name", list_defined_reports())
def test_report_matches_definition_on_sample_data(spark, sample, name):
    assert_matches_definition(REPORTS[name](spark, sample), name, sample)


@pytest.mark.parametrize("name", BATCH_REPORTS)
def test_batch_report_handles_edge_cases_and_avoids_slow_operators(
    spark, awkward, capsys, name
):
    result = REPORTS[name](spark, awkward)
    assert_matches_definition(result, name, awkward)
    result.explain()
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|InPandas", capsys.readouterr().out
    )


@pytest.mark.parametrize("name", REPORTS)
def test_empty_input_returns_no_rows_except_stall_warning(spark, empty, name):
    warnings = [("*", "stalled")] if name == "live_stall_watchdog" else []
    assert [row[:2] for row in REPORTS[name](spark, empty).collect()] == warnings


def test_ranking_prunes_columns_and_evaluates_regex_once(spark, awkward, capsys):
    result = REPORTS["top_referrers"](spark, awkward)
    result.toArrow()
    result.explain()
    plan = capsys.readouterr().out.partition("Initial Plan")[0]
    assert re.findall(r"ReadSchema: (\S+)", plan) == [
        "struct<arrival_ts:timestamp,line:string>"
    ]
    assert (
        len(
            [
                node
                for node in plan.splitlines()
                if "RLIKE" in node and "FileScan" not in node
            ]
        )
        == 1
    )


@pytest.mark.parametrize("name", ["traffic_rollup", "late_traffic_upsert"])
def test_total_bytes_is_null_on_bigint_overflow(spark, tmp_path, name):
    log = log_rows(
        [
            (0, log_line(size=2**63 - 1)),
            (0, log_line(size=1)),
            (4000, log_line(4000, size=2**63 - 1)),
        ]
    )
    rows = REPORTS[name](spark, write_tables(tmp_path, access_log=log)).collect()
    assert {(row.requests, row.total_bytes) for row in rows} == {
        (2, None),
        (1, 2**63 - 1),
    }


def test_duplicate_unknown_keys_in_nested_json_are_ignored(spark, tmp_path):
    payloads = [
        '{"id":1,"user":{"x":1,"id":7,"x":2}}',
        '{"id":2,"user":{"x":1,"x":2,"id":"7"}}',
        '{"id":3,"user":"{\\"id\\":7}"}',
        '{"delete":{"why":{"a":1,"a":2},"id":1}}',
    ]
    folder = write_tables(
        tmp_path,
        post_feed=[
            (seq, epoch_micros_at(0), payload) for seq, payload in enumerate(payloads)
        ],
    )
    assert [
        row.author_id
        for row in sorted(REPORTS["post_feed_ingest"](spark, folder).collect())
    ] == [7, None, None]
    assert sorted(
        row.post_id for row in REPORTS["post_store_merge"](spark, folder).collect()
    ) == [2, 3]
