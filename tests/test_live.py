"""Tests for streaming jobs that depend on wall-clock time."""

from __future__ import annotations

import time

from streamlens.operators.health import AlarmRule
from streamlens.plans import streams
from streamlens.sources.sinks import SnapshotTable
from streamlens.streaming import alarms, capture, outages, rankings, sessions, watchdog
from streamlens.streaming.job import CATCH_UP, Mode, Run
from tests.replay import eventually
from tests.tables import START, log_line, log_rows, post_rows, write_tables

FAST_RUN = Run(interval=0.2)


def test_watchdog_warns_once_per_stall_and_reports_recovery(rig):
    def read_events():
        sorted_rows = sorted(
            rig.rows(watchdog.FEED_EVENTS_SCHEMA), key=lambda row: row.noticed_at
        )
        return [(row.event, row.lines) for row in sorted_rows]

    rig.deliver("access_log", log_rows([(0, log_line()), (1, None)]))
    rig.run(watchdog.run_stall_watchdog, FAST_RUN, patience=1)
    eventually(read_events)
    rig.deliver("access_log", log_rows([(2, log_line())]))
    eventually(lambda: len(read_events()) == 3)
    assert read_events() == [("stalled", 2), ("resumed", 3), ("stalled", 3)]


def test_watchdog_reports_feed_that_never_starts(spark, tmp_path):
    (tmp_path / "access_log.parquet").mkdir()
    (warning,) = streams.live_stall_watchdog(spark, str(tmp_path)).collect()
    assert warning[:4] == ("*", "stalled", 0, None)


def test_watchdog_reports_registered_site_with_no_input(rig, tmp_path):
    folder = write_tables(tmp_path, sites=[("a.example", None), ("mute.example", None)])
    rig.deliver("access_log", log_rows([(0, log_line())]))
    rig.run(
        watchdog.run_stall_watchdog,
        FAST_RUN,
        patience=1,
        sites=f"{folder}/sites.parquet",
    )
    eventually(lambda: rig.rows(watchdog.FEED_EVENTS_SCHEMA))
    assert {row.site: row.lines for row in rig.rows(watchdog.FEED_EVENTS_SCHEMA)} == {
        "a.example": 1,
        "mute.example": 0,
    }


def test_heartbeat_sets_stall_flag_without_new_input(rig):
    rig.deliver("access_log", log_rows([(time.time() - START, log_line())]))
    rig.run(alarms.run_error_alarm, FAST_RUN, rule=AlarmRule(stall_after=2))
    eventually(
        lambda: any(row.stalled for row in rig.rows(alarms.ERROR_TIMELINE_SCHEMA))
    )
    assert [
        (row.success, row.stalled) for row in rig.rows(alarms.ERROR_TIMELINE_SCHEMA)[:4]
    ] == [*[(1, False)] * 3, (1, True)]
    # Relay batches are deleted once the downstream query has consumed them.
    oldest_batch_dir = min(rig.checkpoint.glob("relay/batch=*"))
    eventually(lambda: not oldest_batch_dir.exists())


def test_heartbeat_flushes_windows_and_is_excluded_from_ranking(rig):
    rig.deliver(
        "access_log",
        log_rows([(time.time() - START, log_line(referrer="https://blog.test/"))]),
    )
    rig.run(rankings.run_top_referrers, FAST_RUN, size=3)
    eventually(lambda: len(rig.rows(rankings.TOP_REFERRERS_SCHEMA)) >= 3)
    assert [row[1:] for row in rig.rows(rankings.TOP_REFERRERS_SCHEMA)] == [
        (1, "https://blog.test/", 1)
    ] * 3


def test_outage_monitor_reports_ongoing_outage_and_counts_delayed_line(rig):
    def read_timeline():
        return rig.rows(outages.OUTAGE_TIMELINE_SCHEMA)

    rig.deliver("access_log", log_rows([(0, log_line(referrer="first"))]))
    job = rig.run(outages.run_outage_monitor, FAST_RUN, size=3, stall_after=3)
    eventually(lambda: len(read_timeline()) >= 8)
    actual = [
        (row.success, row.top_referrers, row.stalled) for row in read_timeline()[:8]
    ]
    assert actual == [(1, ["first"], False)] * 3 + [(0, [], False)] * 4 + [
        (0, [], True)
    ]

    job.stop()
    rig.deliver("access_log", log_rows([(1, log_line(referrer="held up"))]))
    rig.run(outages.run_outage_monitor, FAST_RUN, size=3, stall_after=3)
    eventually(
        lambda: sum(row.top_referrers == ["held up"] for row in read_timeline()) == 3
    )
    ticks = [row.tick - START for row in read_timeline()]
    assert ticks == list(range(1, len(ticks) + 1))


def test_idle_sessions_expire_from_snapshot_by_wall_clock(rig):
    rig.deliver("access_log", log_rows([(0, log_line())]))
    rig.run(sessions.run_session_tracking, CATCH_UP, gap=3, step=1)
    snapshot_table = SnapshotTable(rig.spark, str(rig.output))
    assert snapshot_table.latest().count() == 1
    job = rig.run(sessions.run_session_tracking, Run(interval=1), gap=3, step=1)
    job.wait(until=lambda: snapshot_table.ids()[-1] >= 6)
    assert snapshot_table.latest().count() == 0


def test_idle_session_expires_exactly_once_without_new_input(rig):
    rig.deliver("access_log", log_rows([(0, log_line()), (1, log_line())]))
    job = rig.run(sessions.run_session_expiry, FAST_RUN, gap=2, step=1)
    eventually(lambda: rig.rows(sessions.SESSION_LIFETIMES_SCHEMA, "ended"))
    job.stop()
    rig.run(sessions.run_session_expiry, CATCH_UP, gap=2, step=1)
    (session,) = sessions.read_session_lifetimes(rig.spark, str(rig.output)).collect()
    assert (session.session_length, session.expired_tick) == (2, START + 4)
    assert SnapshotTable(rig.spark, str(rig.checkpoint / "carry")).latest().count() == 0


def test_live_capture_stops_when_quota_is_exceeded(rig):
    job = rig.run(capture.run_post_capture, FAST_RUN, quota=1)
    rig.deliver(
        "posts", post_rows([(0, "one"), (1, "two"), (2, "three"), (30, "four")])
    )
    eventually(lambda: not job.queries[0].isActive)
    assert job.queries[0].exception() is None
    assert [
        row.line
        for row in sorted(capture.read_capture(rig.spark, str(rig.output)).collect())
    ] == ["one", "two"]


def test_heartbeat_is_disabled_when_it_could_advance_time_past_backlog():
    run_configs = [
        Run(),
        Run(heartbeat=False),
        Run(Mode.CATCH_UP),
        Run(files_per_batch=1),
    ]
    assert [run_config.follows_wall_clock for run_config in run_configs] == [
        True,
        False,
        False,
        False,
    ]
