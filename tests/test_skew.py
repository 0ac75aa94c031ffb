"""Test that hot keys do not skew data into a single task, using task metrics from the Spark event log."""

from __future__ import annotations

import json
import uuid
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count_distinct,
    lag,
    lit,
    timestamp_micros,
    when,
)

from streamlens.operators import matching, navigation, posts, ranking, sessions, skew
from streamlens.session import scoped_settings
from streamlens.sources.sinks import SnapshotTable
from streamlens.sources.streams import Source
from streamlens.sources.tables import read_requests
from streamlens.streaming import sessions as session_jobs
from streamlens.streaming.job import CATCH_UP
from streamlens.streaming.landing import run_line_landing
from tests.replay import eventually
from tests.tables import START, log_line, log_rows

NUM_ROWS = 60_000
# Without these settings, broadcast joins or partition coalescing would hide skew in a table this small.
LARGE_DATA_SETTINGS = {
    "spark.sql.shuffle.partitions": "48",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def make_skewed_df(spark, seconds: int) -> DataFrame:
    """Generate rows spanning `seconds`, with a third sharing the same IP, URL and parent post."""
    row_id = col("id")
    is_hot = row_id % 3 == 0
    key = when(is_hot, "hot").otherwise((row_id % 5000).cast("string"))
    return spark.range(1, NUM_ROWS, numPartitions=8).withColumns(
        {
            **dict.fromkeys(["seq", "post_id"], row_id),
            **dict.fromkeys(["site", "ip", "url", "link"], key),
            "arrival_ts": timestamp_micros(
                row_id * (seconds * 10**6 // NUM_ROWS) + START * 10**6
            ),
            "status": when(row_id % 7 == 0, 500).otherwise(200),
            "reply_to_id": when(is_hot, 1),
        }
    )


def measure_query_shuffle_reads(spark, build_query, seconds: int = 3600) -> list[int]:
    def run_query() -> None:
        with scoped_settings(spark, LARGE_DATA_SETTINGS):
            build_query(make_skewed_df(spark, seconds)).write.format("noop").mode(
                "append"
            ).save()

    return measure_shuffle_reads(spark, run_query)


def measure_shuffle_reads(spark, action) -> list[int]:
    return [
        task["Shuffle Read Metrics"]["Total Records Read"]
        for task in collect_task_metrics(spark, action)
    ]


def collect_task_metrics(spark, action) -> list[dict]:
    (log_path,) = Path(spark.sparkContext.getConf().get("spark.eventLog.dir")).iterdir()
    marker_id = uuid.uuid4().hex

    def run_marker_job(name: str) -> None:
        spark.sparkContext.setJobDescription(f"{name}_{marker_id}")
        spark.range(1).collect()
        spark.sparkContext.setJobDescription(None)

    with log_path.open("rb") as event_log:
        event_log.seek(0, 2)
        run_marker_job("begin")
        action()
        run_marker_job("end")
        buffer = bytearray()
        eventually(
            lambda: buffer.extend(event_log.read())
            or f"end_{marker_id}".encode() in buffer
        )
    events = buffer.partition(f"begin_{marker_id}".encode())[2].partition(
        f"end_{marker_id}".encode()
    )[0]
    tasks = [
        json.loads(line)
        for line in events.splitlines()
        if line.startswith(b'{"Event":"SparkListenerTaskEnd"')
    ]
    return [task["Task Metrics"] for task in tasks if "Task Metrics" in task]


def retries(rows: DataFrame) -> DataFrame:
    attempts = matching.request_attempts(rows)
    return matching.match_retries(
        attempts.filter("failed"), attempts.filter("NOT failed")
    )


OPERATORS = {
    "sessions": sessions.sessionize,
    "steps": navigation.step_counts,
    "funnel": lambda rows: navigation.funnel_depths(rows, ["hot", "1"]),
    "ranking": lambda rows: ranking.sliding_top_k(rows, "url", slide=10),
    "retries": retries,
    "link traffic": lambda rows: matching.count_requests_around_mentions(
        rows.filter("status = 500"), rows
    ),
    "threads": posts.threads,
}


@pytest.mark.parametrize("seconds", [3600, 5, 0])
@pytest.mark.parametrize("name", OPERATORS)
def test_max_task_shuffle_read_is_below_half_of_hot_key_rows(
    spark, monkeypatch, name, seconds
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", -1)
    assert (
        max(measure_query_shuffle_reads(spark, OPERATORS[name], seconds)) < NUM_ROWS / 6
    )


def test_sessionize_shuffles_less_than_half_of_input_rows(spark, large_sample):
    lines = read_requests(spark, large_sample)
    assert (
        sum(measure_query_shuffle_reads(spark, lambda _: sessions.sessionize(lines)))
        < lines.count() / 2
    )


@pytest.mark.parametrize(
    "job",
    [
        session_jobs.run_session_tracking,
        session_jobs.run_session_expiry,
        session_jobs.run_session_updates,
    ],
)
def test_small_batch_does_not_shuffle_idle_sessions(rig, job):
    visitors = [(0, log_line(ip=f"visitor{n}")) for n in range(2000)]
    *lines, second, third, last = log_rows(
        [*visitors, *[(offset, log_line(ip="visitor0")) for offset in (30, 60, 90)]]
    )
    for batch in ([*lines, second], [third]):
        rig.deliver("access_log", batch)
        rig.run(job, CATCH_UP)
    rig.deliver("access_log", [last])
    assert (
        sum(measure_shuffle_reads(rig.spark, lambda: rig.run(job, CATCH_UP)))
        < len(visitors) / 10
    )
    state = SnapshotTable(rig.spark, str(rig.checkpoint / "carry")).latest()
    assert state.agg(count_distinct("ip"), F.sum("session_length")).first() == (
        len(visitors),
        len(visitors) + 3,
    )


@pytest.mark.parametrize(
    ("limit", "sizes"), [(skew.BROADCAST_BYTES, [3, 7]), (-1, [10, 0])]
)
def test_rows_are_split_only_when_changed_keys_fit_broadcast_threshold(
    spark, monkeypatch, limit, sizes
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", limit)
    assert [
        df.count()
        for df in skew.split_by_changed_keys(
            spark.range(10), spark.range(7, 20), by="id"
        )
    ] == sizes


def test_shuffle_metrics_detect_skew_in_naive_window(spark):
    def select_previous_url(rows: DataFrame) -> DataFrame:
        return rows.select(lag("url").over(Window.partitionBy("ip").orderBy("seq")))

    assert max(measure_query_shuffle_reads(spark, select_previous_url)) >= NUM_ROWS / 3


def test_landing_backlog_reads_at_most_split_size_per_task(rig):
    split_bytes = 1 << 20
    lines = rig.spark.range(NUM_ROWS, numPartitions=1).select(
        concat(lit(log_line()), "id").alias("value")
    )
    lines.select(col("value").cast("binary")).write.parquet(
        str(rig.inbox), mode="append"
    )

    def run_landing() -> None:
        with scoped_settings(
            rig.spark, {"spark.sql.files.maxPartitionBytes": str(split_bytes)}
        ):
            run_line_landing(
                rig.spark,
                Source(str(rig.inbox)),
                str(rig.output),
                str(rig.checkpoint),
                CATCH_UP,
            )

    assert (
        0
        < max(
            task["Input Metrics"]["Bytes Read"]
            for task in collect_task_metrics(rig.spark, run_landing)
        )
        <= split_bytes
    )
    assert [row.seq for row in rig.rows("seq bigint")] == list(range(NUM_ROWS))
