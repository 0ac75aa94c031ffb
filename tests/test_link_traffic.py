"""Tests that link traffic is exact regardless of the lag between the post and log streams. All data is synthetic."""

from __future__ import annotations

import pytest

from streamlens.functions.ticks import DAY
from streamlens.sources.files import Files
from streamlens.sources.sinks import read_result
from streamlens.sources.tables import table_path
from streamlens.streaming.job import CATCH_UP, DELAYED_TABLE, FINISH
from streamlens.streaming.matching import LINK_TRAFFIC_SCHEMA, run_link_traffic
from streamlens.streaming.replay import PERIOD_SETTING, replay_table
from tests.replay import deliver, settings
from tests.tables import arrow_table, log_line, log_rows, post_rows, write_tables

LINK = "https://a.example/"
# Each post arrives on the hour, so its matching requests span an hour boundary.
POST_TIMES = [0, 2 * DAY, 4 * DAY]
POSTS = post_rows([(post_time, f"see {LINK}") for post_time in POST_TIMES])
LOG = log_rows(
    [
        (post_time + offset, log_line())
        for post_time in POST_TIMES
        for offset in (-301, -300, -1, 0, 1, 299, 300)
    ]
)
EXPECTED = [(post_id, LINK, 2, 3) for post_id in range(3)]


@pytest.mark.parametrize(
    "order", [("access_log", "posts"), ("posts", "access_log")], ids="-then-".join
)
def test_counts_are_exact_when_either_stream_lags_by_days(rig, tmp_path, order):
    log_dir = tmp_path / "log"
    log_dir.mkdir()
    for table, run_config in zip(order, (CATCH_UP, FINISH)):
        rows, input_dir = (POSTS, rig.inbox) if table == "posts" else (LOG, log_dir)
        deliver(arrow_table(table, rows), input_dir)
        rig.run(run_link_traffic, run_config, log_source=str(log_dir))
    assert rig.rows(LINK_TRAFFIC_SCHEMA) == EXPECTED


def test_multi_day_replay_keeps_streams_in_sync(spark, tmp_path):
    folder = write_tables(tmp_path, posts=POSTS, access_log=LOG)
    with settings(spark, {PERIOD_SETTING: str(DAY)}):
        output = replay_table(
            spark,
            folder,
            "posts",
            run_link_traffic,
            log_source=table_path(folder, "access_log"),
        )
    assert sorted(read_result(spark, output, LINK_TRAFFIC_SCHEMA).collect()) == EXPECTED
    assert not Files(spark, output).exists(f"{output}/{DELAYED_TABLE}")
