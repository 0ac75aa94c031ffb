"""Test that streaming results are unaffected by batch boundaries, restarts and failures."""

from __future__ import annotations

import pytest

from streamlens.plans import streams
from streamlens.plans.definitions import list_defined_reports
from streamlens.sources.streams import Source
from streamlens.sources.tables import SCHEMAS
from streamlens.streaming import capture, landing
from streamlens.streaming.job import CATCH_UP, FINISH
from tests.compare import assert_matches_definition
from tests.replay import (
    crashing,
    deliver,
    split_in_arrival_order,
    delete_last_commits,
    settings,
)
from tests.tables import post_rows

STREAMING_REPORTS = [name for name in list_defined_reports() if hasattr(streams, name)]
SMALL_SPLIT_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "4k",
    "spark.sql.files.openCostInBytes": "1",
}


@pytest.fixture
def interrupted(monkeypatch, rig, tmp_path):
    """Deliver each job's input in three batches. Crash the second between writes, then retry and replay it."""

    def replay_with_restarts(spark, folder, table, job, **options):
        batches_by_dir = {
            rig.inbox: split_in_arrival_order(folder, table, [0.31, 0.77])
        }
        if "log_source" in options:
            options["log_source"] = str(tmp_path / "log-inbox")
            batches_by_dir[tmp_path / "log-inbox"] = split_in_arrival_order(
                folder, "access_log", [0.1, 0.8]
            )
        for batch_index, run_mode in enumerate([CATCH_UP, CATCH_UP, FINISH]):
            for input_dir, batches in batches_by_dir.items():
                deliver(batches[batch_index], input_dir)
            if batch_index == 1:
                with crashing(monkeypatch, after_renames=2), settings(
                    spark, SMALL_SPLIT_SETTINGS
                ):
                    rig.run(job, run_mode, **options)
            rig.run(job, run_mode, **options)
            if batch_index == 1:
                delete_last_commits(rig.checkpoint)
        return str(rig.output)

    monkeypatch.setattr(streams, "replay_table", replay_with_restarts)


@pytest.mark.parametrize("name", STREAMING_REPORTS)
def test_restarts_and_replayed_batches_do_not_affect_results(
    spark, awkward, interrupted, name
):
    assert_matches_definition(getattr(streams, name)(spark, awkward), name, awkward)


def test_landing_assigns_seq_exactly_once_after_crash_and_split_size_change(
    rig, monkeypatch
):
    def run_landing() -> None:
        source = Source(str(rig.inbox), "text")
        landing.run_line_landing(
            rig.spark, source, str(rig.output), str(rig.checkpoint), CATCH_UP
        )

    lines = [f"line {n:040}" for n in range(900)]
    (rig.inbox / "0.log").write_text("\n".join(lines[:100]))
    run_landing()
    (rig.inbox / "1.log").write_text("\n".join(lines[100:]))
    with crashing(monkeypatch, after_renames=0):
        run_landing()
    assert len(rig.rows(SCHEMAS["access_log"])) == 100
    with settings(rig.spark, SMALL_SPLIT_SETTINGS):
        run_landing()
    rows = rig.rows(SCHEMAS["access_log"])
    assert [row.seq for row in rows] == list(range(900)) and sorted(
        row.line for row in rows
    ) == lines


@pytest.mark.parametrize("after_renames", [1, 3, 4])
def test_capture_recovers_from_crash_in_batch_exceeding_quota(
    rig, monkeypatch, after_renames
):
    rig.deliver(
        "posts", post_rows([(0, "one"), (1, "two"), (2, "three"), (30, "four")])
    )
    with crashing(monkeypatch, after_renames):
        rig.run(capture.run_post_capture, CATCH_UP, quota=1)
    rig.run(capture.run_post_capture, CATCH_UP, quota=1)
    assert [
        row[1:]
        for row in sorted(capture.read_capture(rig.spark, str(rig.output)).collect())
    ] == [
        ("one", 1),
        ("two", 2),
    ]
