"""Tests for streaming job side outputs, output layouts, quotas and run modes."""

from __future__ import annotations

import json
from collections import Counter

import pytest
from pyspark.errors import AnalysisException

from streamlens.operators import skew
from streamlens.sources.request_archive import read_request_records
from streamlens.sources.sinks import BatchTable, SnapshotTable, read_result
from streamlens.sources.streams import Source, connection_options, stream_raw_lines
from streamlens.sources.tables import SCHEMAS
from streamlens.streaming import (
    alarms,
    capture,
    feed,
    ingest,
    landing,
    matching,
    panes,
    posts,
    rankings,
    sessions,
    traffic,
)
from streamlens.streaming.job import CATCH_UP, FINISH, Mode, Run
from streamlens.streaming.panes import DELAYED_ROWS_SCHEMA
from tests.compare import assert_distinct_estimates, exact_window_visitors
from tests.replay import crashing, deliver, split_in_arrival_order, delete_last_commits
from tests.tables import (
    START,
    arrow_table,
    epoch_micros_at,
    log_line,
    log_rows,
    post_rows,
)
from tests.test_skew import collect_task_metrics


def count_input_records(spark, action) -> int:
    return sum(
        task["Input Metrics"]["Records Read"]
        for task in collect_task_metrics(spark, action)
    )


def test_empty_batch_exports_no_file(rig):
    rig.deliver("access_log", [])
    rig.run(ingest.run_request_export, CATCH_UP)
    assert list(rig.output.rglob("*.json")) == []
    rig.deliver("access_log", log_rows([(0, log_line())]))
    rig.run(ingest.run_request_export, CATCH_UP)
    (output_file,) = rig.output.rglob("*.json")
    assert json.loads(output_file.read_text()) == {
        "url": "/",
        "status": 200,
        "agent": "agent/1",
    }


def test_lines_are_partitioned_by_utc_date_or_quarantined_with_reason(rig):
    lines = [
        log_line(3599, zone_minutes=330),
        log_line(3600, zone_minutes=-480),
        " ",
        "garbage",
        log_line("-"),
    ]
    rig.deliver("access_log", log_rows([(4000, line) for line in lines]))
    rig.run(ingest.run_log_ingest, CATCH_UP)
    partitions = sorted(path.name for path in (rig.output / "requests").iterdir())
    assert partitions == ["event_date=2025-02-28", "event_date=2025-03-01"]
    quarantined = [
        row[-2:] for row in rig.rows(ingest.LINE_QUARANTINE_SCHEMA, "quarantine")
    ]
    assert quarantined == list(zip(["blank", "malformed", "bad_time"], lines[2:]))


def test_only_malformed_and_unknown_messages_are_quarantined(rig):
    payloads = [
        "{",
        "{}",
        "",
        '{"id":1}',
        '{"delete":{"id":1}}',
        '{"limit":{"missed":1}}',
    ]
    rig.deliver(
        "post_feed",
        [(seq, epoch_micros_at(0), payload) for seq, payload in enumerate(payloads)]
        * 2,
    )
    rig.run(feed.run_feed_ingest, CATCH_UP)
    assert [
        row[-2:] for row in rig.rows(feed.FEED_QUARANTINE_SCHEMA, "quarantine")
    ] == [("broken", "{"), ("unknown", "{}")]


@pytest.mark.parametrize(
    "job", [traffic.run_event_time_status_counts, sessions.run_event_time_sessions]
)
def test_lines_over_a_minute_late_are_written_to_late_table(rig, job):
    rig.deliver(
        "access_log",
        log_rows([(60, log_line(0)), (60.000001, log_line(0, status=404))]),
    )
    rig.run(job, CATCH_UP)
    assert [row.line for row in rig.rows(traffic.LATE_LINES_SCHEMA, "late")] == [
        log_line(0, status=404)
    ]


def test_finish_mode_scans_written_sessions_once(rig):
    # Synthetic input: one line per visitor, a null line and a malformed line. Every row is duplicated.
    num_visitors = 500
    rows = (
        log_rows(
            [
                *[(10 * n, log_line(10 * n, ip=f"v{n}")) for n in range(num_visitors)],
                (1, None),
                (2, "garbage"),
            ]
        )
        * 2
    )
    rig.deliver("access_log", rows)
    assert (
        count_input_records(
            rig.spark, lambda: rig.run(sessions.run_event_time_sessions, FINISH)
        )
        < len(rows) + 2 * num_visitors
    )
    assert [
        row.session_length
        for row in rig.rows(sessions.EVENT_TIME_SESSIONS_SCHEMA, "sessions")
    ] == [1] * num_visitors


@pytest.mark.parametrize(("caught_up", "after_renames"), [(0, 7), (1, 4), (2, 0)])
def test_finish_mode_writes_sessions_exactly_once_across_restarts(
    rig, monkeypatch, caught_up, after_renames
):
    rows = log_rows(
        [
            (n, log_line(n, ip=ip))
            for n, ip in [(0, "A"), (4000, "B"), (4010, "B"), (8000, "C")]
        ]
    )
    for batch_index, batch in enumerate([rows[:2], rows[1:]]):
        rig.deliver("access_log", batch)
        if batch_index < caught_up:
            rig.run(sessions.run_event_time_sessions, CATCH_UP)
    delete_last_commits(rig.checkpoint)
    run_config = Run(Mode.FINISH, files_per_batch=1)
    with crashing(monkeypatch, after_renames):
        rig.run(sessions.run_event_time_sessions, run_config)
    rig.run(sessions.run_event_time_sessions, run_config)
    session_rows = rig.rows(sessions.EVENT_TIME_SESSIONS_SCHEMA, "sessions")
    assert [(row.ip, row.session_length) for row in session_rows] == [
        ("A", 1),
        ("B", 2),
        ("C", 1),
    ]


def test_capture_writes_entire_batch_that_exceeds_quota(rig):
    arrivals = [0] * 600 + [1] * 400 + [3] * 5 + [9] * 9
    rows = post_rows([(second, "text") for second in arrivals])
    for batch in (rows[:1002], rows[1002:], post_rows([(20, "too late")])):
        rig.deliver("posts", batch)
        job = rig.run(capture.run_post_capture, CATCH_UP)
    counts_df = (
        capture.read_capture(rig.spark, str(rig.output))
        .groupBy("batch_ms", "total_posts")
        .count()
    )
    batch_counts = [
        (batch_ms // 1000 - START, *counts)
        for batch_ms, *counts in sorted(counts_df.collect())
    ]
    assert batch_counts == [(1, 600, 600), (2, 1000, 400), (4, 1005, 5)]
    assert job.queries == []


def test_every_batch_publishes_open_sessions_including_idle(rig):
    snapshots = []
    for second, ip in [(0, "A"), (1000, "B"), (1795, "C"), (1800, "C"), (1800, "A")]:
        rig.deliver("access_log", log_rows([(second, log_line(ip=ip))]))
        rig.run(
            sessions.run_session_tracking,
            CATCH_UP,
            sql="SELECT ip, session_length FROM sessionData",
        )
        snapshots.append(
            dict(SnapshotTable(rig.spark, str(rig.output)).latest().collect())
        )
    assert snapshots == [
        {"A": 1},
        {"A": 1, "B": 1},
        {"A": 1, "B": 1, "C": 1},
        {"B": 1, "C": 2},
        {"A": 2, "B": 1, "C": 2},
    ]


def test_invalid_session_sql_fails_before_stream_starts(rig):
    with pytest.raises(AnalysisException):
        rig.run(
            sessions.run_session_tracking,
            CATCH_UP,
            sql="SELECT no_such_column FROM sessionData",
        )


def test_rate_limited_backlog_is_processed_before_end_of_stream(rig, awkward):
    for batch in split_in_arrival_order(awkward, "access_log", [0.3, 0.6]):
        deliver(batch, rig.inbox)
    rig.run(traffic.run_window_visitors, Run(Mode.FINISH, files_per_batch=1))
    estimates_df = read_result(
        rig.spark, str(rig.output), traffic.WINDOW_VISITORS_SCHEMA
    )
    assert_distinct_estimates(estimates_df, exact_window_visitors(awkward))


def test_out_of_order_rows_within_allowed_lateness_are_counted(rig):
    for second, mode in [(20, Mode.CATCH_UP), (0, Mode.FINISH)]:
        rig.deliver(
            "access_log", log_rows([(second, log_line(request="PUT /a HTTP/1.1"))])
        )
        rig.run(
            rankings.run_top_request_parts,
            Run(mode, disorder=20),
            part="method",
            size=30,
            slide=10,
        )
    assert [
        (row.name, row.n) for row in rig.rows(rankings.TOP_REQUEST_PARTS_SCHEMA)
    ] == [("PUT", n) for n in (1, 1, 2, 1, 1)]


def deliver_interleaved(rig, table: str, rows: list[tuple]) -> Run:
    """Write three files that each span the full time range and return a ``Run`` that reads one file per batch."""
    for file_index in range(3):
        rig.deliver(table, rows[file_index::3])
    return Run(Mode.FINISH, files_per_batch=1)


def test_late_posts_are_counted_and_recorded_as_delayed(rig):
    rig.run(
        posts.run_post_lengths,
        deliver_interleaved(rig, "posts", post_rows([(n, "text") for n in range(300)])),
    )
    assert rig.rows(posts.POST_LENGTHS_SCHEMA)[-1].total_posts == 300
    assert [
        row.due_tick - START - 1 for row in rig.rows(DELAYED_ROWS_SCHEMA, "_delayed")
    ] == [n for n in range(295) if n % 3]


def test_late_posts_are_all_captured(rig):
    rig.run(
        capture.run_post_capture,
        deliver_interleaved(rig, "posts", post_rows([(n, str(n)) for n in range(30)])),
    )
    captured_rows = capture.read_capture(rig.spark, str(rig.output)).collect()
    assert (
        sorted(int(row.line) for row in captured_rows) == list(range(30))
        and max(row.total_posts for row in captured_rows) == 30
    )


def test_late_lines_are_counted_for_full_window_duration(rig):
    run_config = deliver_interleaved(
        rig,
        "access_log",
        log_rows([(n, log_line(referrer="blog")) for n in range(300)]),
    )
    rig.run(rankings.run_top_referrers, run_config, size=5)
    assert sum(row.n for row in rig.rows(rankings.TOP_REFERRERS_SCHEMA)) == 300 * 5


def test_late_errors_are_reported_exactly_once(rig):
    rows = log_rows([(100 * n, log_line(status=500)) for n in range(20)])
    rig.run(
        matching.run_retry_matching, deliver_interleaved(rig, "access_log", rows + rows)
    )
    assert [row.seq for row in rig.rows(matching.RETRIES_SCHEMA)] == list(range(20))


def test_ingest_drops_duplicate_arriving_an_hour_late(rig):
    first_row, second_row = log_rows([(0, log_line()), (3700, log_line())])
    for input_row in (first_row, second_row, first_row):
        rig.deliver("access_log", [input_row])
    rig.run(ingest.run_log_ingest, Run(Mode.CATCH_UP, files_per_batch=1))
    assert [row.seq for row in rig.rows(ingest.REQUEST_TABLE_SCHEMA, "requests")] == [
        0,
        1,
    ]


@pytest.mark.parametrize(
    ("copies", "limit"), [(0, skew.BROADCAST_BYTES), (6, skew.BROADCAST_BYTES), (6, -1)]
)
def test_deduplication_keys_are_read_once_per_batch_for_all_tables(
    rig, monkeypatch, copies, limit
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", limit)
    # Synthetic input: null, blank and malformed lines among valid ones. Both batches span the same time range.
    invalid_lines = [None, "", " ", "garbage", log_line("-")] * 2
    rows = log_rows(list(enumerate(invalid_lines + [log_line()] * 1990)))
    first_batch = rows[::2]
    second_batch = rows[1::2] + rows[:copies]
    rig.deliver("access_log", first_batch)
    rig.run(ingest.run_log_ingest, CATCH_UP)
    rig.deliver("access_log", second_batch)
    assert count_input_records(
        rig.spark, lambda: rig.run(ingest.run_log_ingest, CATCH_UP)
    ) < len(second_batch) + 2 * len(first_batch)
    assert [
        (row.seq, row.line)
        for row in rig.rows(ingest.LINE_QUARANTINE_SCHEMA, "quarantine")
    ] == list(enumerate(invalid_lines))
    assert [
        row.seq for row in rig.rows(ingest.REQUEST_TABLE_SCHEMA, "requests")
    ] == list(range(len(invalid_lines), len(rows)))


def test_pre_epoch_posts_are_counted(rig):
    rig.deliver("posts", post_rows([(-START - 100, "old"), (0, "new")]))
    rig.run(posts.run_post_lengths, FINISH)
    assert [
        (row.tick, row.total_posts) for row in rig.rows(posts.POST_LENGTHS_SCHEMA)
    ] == [(-99, 1), (START + 1, 2)]


def test_pre_epoch_lines_are_monitored(rig):
    rig.deliver(
        "access_log", log_rows([(-START - 100, log_line()), (-START - 99, log_line())])
    )
    rig.run(alarms.run_error_alarm, FINISH)
    assert [
        (row.tick, row.success) for row in rig.rows(alarms.ERROR_TIMELINE_SCHEMA)
    ] == [(-99, 1), (-98, 2)]


def test_pane_is_written_at_most_three_times_regardless_of_window_size(
    rig, monkeypatch
):
    write_counts = Counter()
    original_append = BatchTable.append

    def append_and_count(table: BatchTable, df, batch_id: int) -> None:
        original_append(table, df, batch_id)
        if table.path == str(rig.checkpoint / "panes"):
            write_counts.update(
                row.pane for row in table.read([batch_id], "pane bigint").collect()
            )

    monkeypatch.setattr(BatchTable, "append", append_and_count)
    monkeypatch.setattr(panes, "MERGE_PIECES", 2)
    for row in log_rows([(n, log_line(referrer="blog")) for n in range(12)]):
        rig.deliver("access_log", [row])
    rig.run(rankings.run_top_referrers, Run(Mode.FINISH, files_per_batch=1))
    assert len(write_counts) == 12 and max(write_counts.values()) == 3
    assert [row.n for row in rig.rows(rankings.TOP_REFERRERS_SCHEMA)][:13] == [
        *range(1, 13),
        12,
    ]


def test_retry_matching_state_retains_only_open_window_rows(rig):
    rig.deliver(
        "access_log",
        log_rows(
            [(10 * n, log_line(status=200 if n % 50 else 500)) for n in range(1020)]
        ),
    )
    rig.run(matching.run_retry_matching, CATCH_UP)
    assert (
        SnapshotTable(rig.spark, str(rig.checkpoint / "carry")).latest().count() <= 32
    )


def test_link_traffic_state_is_bounded_when_post_stream_is_idle(rig, tmp_path):
    deliver(
        arrow_table(
            "access_log", log_rows([(100 * n, log_line()) for n in range(1000)])
        ),
        tmp_path / "log",
    )
    rig.run(
        matching.run_link_traffic,
        CATCH_UP,
        log_source=str(tmp_path / "log"),
        max_lag=1000,
    )
    assert (
        SnapshotTable(rig.spark, str(rig.checkpoint / "carry")).latest().count() == 17
    )


def test_finished_job_rejects_new_input(rig):
    rig.run(ingest.run_request_export, FINISH)
    with pytest.raises(RuntimeError, match="cannot take more input"):
        rig.run(ingest.run_request_export, CATCH_UP)


def test_job_leaves_spark_conf_unchanged(rig):
    original_conf = rig.spark.conf.getAll
    rig.run(posts.run_text_archive, CATCH_UP)
    assert rig.spark.conf.getAll == original_conf


def test_landed_lines_are_timestamped_sequenced_and_readable_downstream(
    spark, tmp_path
):
    input_dir = tmp_path / "spool"
    landing_path = str(tmp_path / "landed")
    checkpoint = tmp_path / "landing"
    input_dir.mkdir()
    source = Source(str(input_dir), "text")
    lines = [log_line(request=f"GET /{n} HTTP/1.1") for n in range(5)]
    for batch_index, batch in enumerate([lines[:2], [], lines[2:]]):
        (input_dir / f"{batch_index}.log").write_text(
            "".join(f"{line}\n" for line in batch)
        )
        landing.run_line_landing(
            spark, source, landing_path, str(checkpoint), CATCH_UP, site="a.example"
        )
        delete_last_commits(checkpoint)
        ingest.run_request_export(
            spark,
            landing_path,
            str(tmp_path / "export"),
            str(tmp_path / "exporting"),
            CATCH_UP,
        )

    rows = sorted(read_result(spark, landing_path, SCHEMAS["access_log"]).collect())
    assert [(row.seq, row.site, row.line) for row in rows] == [
        (n, "a.example", line) for n, line in enumerate(lines)
    ]
    assert rows[0].arrival_ts == rows[1].arrival_ts < rows[2].arrival_ts
    assert read_request_records(spark, str(tmp_path / "export")).count() == 5


def test_each_socket_connection_appends_to_landing_table(rig, monkeypatch):
    # Simulate two socket connections with file sources, each with its own offsets starting from zero.
    for line in ("first", "second"):
        (rig.inbox / line).mkdir()
        (rig.inbox / line / "lines.log").write_text(line)
        stream_df = stream_raw_lines(rig.spark, Source(str(rig.inbox / line), "text"))
        monkeypatch.setattr(landing, "stream_raw_lines", lambda *_, df=stream_df: df)
        source = Source("logs.example:9999", "socket")
        landing.run_line_landing(
            rig.spark, source, str(rig.output), str(rig.checkpoint), CATCH_UP
        )
    assert [(row.seq, row.line) for row in rig.rows(SCHEMAS["access_log"])] == [
        (0, "first"),
        (1, "second"),
    ]


def test_socket_and_kafka_addresses_map_to_reader_options():
    assert connection_options(Source("logs.example:9999", "socket")) == {
        "host": "logs.example",
        "port": "9999",
    }
    assert connection_options(
        Source("broker.example:9092", "kafka", {"subscribe": "access"})
    ) == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "startingOffsets": "earliest",
        "subscribe": "access",
    }
