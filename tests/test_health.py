"""Boundary tests for health verdicts, alarm cooldowns, stall detection and anomaly detection."""

from __future__ import annotations

from streamlens.operators import health, traffic
from streamlens.plans import streams
from tests.tables import START, make_input_df, log_line, log_rows, write_tables


def test_verdict_thresholds(spark):
    totals_df = spark.createDataFrame(
        [(50, 50), (68, 34), (67, 34), (0, 101)], "success bigint, failure bigint"
    )
    assert health.with_verdict(totals_df).select("verdict", "ratio").collect() == [
        ("insufficient", 1.0),
        ("ok", 0.5),
        ("breach", 34 / 67),
        ("breach", None),
    ]


def test_cooldown_starts_at_last_emitted_alarm(spark):
    breach_runs = [(100, 100), (1900, 1901), (3701, 3702), (5000, 9105)]
    alarms_df = health.alarms_from_runs(
        spark.createDataFrame(breach_runs[::-1], "first_tick bigint, last_tick bigint"),
        1800,
    )
    assert [row.tick for row in alarms_df.collect()] == [
        100,
        1901,
        3702,
        5503,
        7304,
        9105,
    ]


def test_unchanged_total_is_a_stall_even_when_nonzero(spark):
    panes_df = spark.createDataFrame(
        [(1, 1, 0)], "pane bigint, success bigint, failure bigint"
    )
    assert sorted(health.detect_stalls(panes_df, [], range(1, 341)).collect()) == [
        (32, 300, 1),
        (332, 340, 0),
    ]


def test_error_alarm_job_preserves_state_across_idle_days(spark, tmp_path):
    bursts = [
        (second, log_line(status=500))
        for second in (0, 86_300, 87_000, 200_000)
        for _ in range(101)
    ]
    timeline_df = streams.error_alarm_job(
        spark, write_tables(tmp_path, access_log=log_rows(bursts))
    )
    assert timeline_df.count() == 200_001
    assert sorted(
        row.tick - START for row in timeline_df.filter("action = 'alarm'").collect()
    ) == [1, 86_301, 200_001]
    assert timeline_df.filter("NOT stalled").count() == 6 * 31 + 1


def test_z_score_of_exactly_three_is_not_an_anomaly(spark):
    def collect_anomalies(last_count):
        counts = [1, 3] * 15 + [last_count]
        rows = log_rows(
            [
                (60 * minute, None)
                for minute, count in enumerate(counts)
                for _ in range(count)
            ]
        )
        return (
            traffic.detect_anomalies(make_input_df(spark, "access_log", rows))
            .select("n", "baseline", "z")
            .collect()
        )

    assert collect_anomalies(5) == []
    assert collect_anomalies(6) == [(6, 2.0, 4.0)]
