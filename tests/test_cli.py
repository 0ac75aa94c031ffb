"""Tests for the command-line interface."""

from __future__ import annotations

import json

import pytest

from streamlens.catalog import JOBS, REPORTS
from streamlens.cli import build_parser, main
from streamlens.streaming import alarms, posts
from tests.compare import assert_matches_definition
from tests.tables import START, log_line, log_rows


def location_args(rig) -> list[str]:
    return [
        f"--source={rig.inbox}",
        f"--output={rig.output}",
        f"--checkpoint={rig.checkpoint}",
        "--mode=finish",
    ]


def test_report_writes_to_output_directory(spark, awkward, tmp_path):
    main(
        ["report", "request_parts", f"--tables={awkward}", f"--output={tmp_path}/parts"]
    )
    assert_matches_definition(
        spark.read.parquet(f"{tmp_path}/parts"), "request_parts", awkward
    )


def test_report_runs_on_imported_log_files(spark, tmp_path):
    (tmp_path / "access.log").write_text(
        f"{log_line(0)}\n{log_line(10)}\ngarbage\n{log_line(400)}\n"
    )
    main(["import", f"--files={tmp_path}/access.log", f"--tables={tmp_path}"])
    main(
        [
            "report",
            "client_bursts",
            f"--tables={tmp_path}",
            f"--output={tmp_path}/bursts",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/bursts").collect() == [
        ("10.0.0.1", 3, 2, START + 11)
    ]


def test_flags_configure_alarm_rule(rig):
    rig.deliver(
        "access_log", log_rows([(0, log_line(status=500)), (5, log_line(status=500))])
    )
    main(
        ["stream", "site_alarms", *location_args(rig), "--min-events=0", "--cooldown=1"]
    )
    assert [row.alarm_no for row in rig.rows(alarms.SITE_ALARMS_SCHEMA)] == [1, 2, 3]


def test_posts_can_be_streamed_from_json(rig):
    post = {"post_id": 1, "arrival_ts": "2025-03-01T00:00:00Z", "text": "a😀"}
    (rig.inbox / "posts.json").write_text(json.dumps(post))
    main(["stream", "post_lengths", *location_args(rig), "--format=json"])
    assert [row.max_length for row in rig.rows(posts.POST_LENGTHS_SCHEMA)] == [3]


def test_help_lists_all_reports(capsys):
    with pytest.raises(SystemExit, match="0"):
        main(["report", "--help"])
    assert set(REPORTS) <= set(capsys.readouterr().out.split())


def test_every_job_has_help_text(capsys):
    parser = build_parser()
    for name in JOBS:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args(["stream", name, "--help"])
        assert "--checkpoint" in capsys.readouterr().out
