"""Streaming error alarms and stall detection.

The log is pre-aggregated to one row per site and second before it reaches the Python state function, so that
function's cost scales with elapsed time rather than traffic volume.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from streamlens.functions.access_log import outcome_counts
from streamlens.functions.ticks import DAY
from streamlens.operators.health import DEFAULT_RULE, AlarmRule, with_action
from streamlens.operators.parsing import parse_lines
from streamlens.operators.windows import sum_aggregates
from streamlens.sources.streams import Source
from streamlens.streaming.job import MIN_EPOCH_SECONDS, LIVE, Job, Run
from streamlens.streaming.panes import WindowAggregator

ERROR_TIMELINE_SCHEMA = "tick bigint, success bigint, failure bigint, ratio double, action string, stalled boolean"
SITE_ALARMS_SCHEMA = (
    "site string, tick bigint, alarm_no int, success bigint, failure bigint"
)

_MONITOR_OUTPUT_SCHEMA = "site string, tick bigint, success bigint, failure bigint, alarm_no int, stalled boolean"
_MONITOR_STATE_SCHEMA = "reported bigint, recent array<bigint>, total bigint, changed_at bigint, last_alarm bigint, alarms bigint"


def _window_totals(panes: np.ndarray, ticks: np.ndarray, window: int) -> np.ndarray:
    """Compute windowed success and failure totals at ``ticks`` from sorted ``(pane, success, failure)`` rows."""
    prefix_sums = np.vstack([[0, 0], panes[:, 1:].cumsum(axis=0)])
    end_idx, start_idx = (
        np.searchsorted(panes[:, 0], bound, side="right")
        for bound in (ticks, ticks - window)
    )
    return (prefix_sums[end_idx] - prefix_sums[start_idx]).T


def _update_monitor_state(
    rule: AlarmRule, key: tuple, batches: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Update one site's state and emit a row per tick up to the latest finalized second, even with no new data."""
    new_panes = (
        []
        if state.hasTimedOut
        else [pdf[["pane", "success", "failure"]].to_numpy(np.int64) for pdf in batches]
    )
    if state.exists:
        last_emitted, recent_panes, last_total, changed_at, last_alarm, alarm_count = (
            state.get
        )
    else:
        last_emitted = changed_at = (
            min(int(chunk[:, 0].min()) for chunk in new_panes) - 1
        )
        recent_panes = []
        last_total = 0
        last_alarm = MIN_EPOCH_SECONDS
        alarm_count = 0
    panes = np.vstack(
        [np.array(recent_panes, dtype=np.int64).reshape(-1, 3), *new_panes]
    )
    panes = panes[panes[:, 0].argsort()]
    horizon = int(
        max(
            state.getCurrentWatermarkMs() + MIN_EPOCH_SECONDS,
            panes[:, 0].max(initial=last_emitted),
        )
    )

    for start in range(last_emitted + 1, horizon + 1, DAY):
        ticks = np.arange(start, min(start + DAY, horizon + 1))
        success, failure = _window_totals(panes, ticks, rule.window)
        totals = success + failure
        change_ticks = np.maximum.accumulate(
            np.where(np.diff(totals, prepend=last_total) != 0, ticks, changed_at)
        )
        last_total = int(totals[-1])
        changed_at = int(change_ticks[-1])

        alarm_no = np.zeros(len(ticks), dtype=np.int32)
        breaches = ticks[rule.is_breach(success, failure)]
        while (
            eligible := breaches[
                np.searchsorted(breaches, last_alarm + rule.cooldown, side="right") :
            ]
        ).size:
            last_alarm = int(eligible[0])
            alarm_count = alarm_count + 1
            alarm_no[last_alarm - start] = alarm_count
        columns = {
            "tick": ticks,
            "success": success,
            "failure": failure,
            "alarm_no": alarm_no,
        }
        yield pd.DataFrame(
            {
                "site": key[0],
                **columns,
                "stalled": ticks - change_ticks > rule.stall_after,
            }
        )

    recent_panes = panes[panes[:, 0] > horizon - rule.window].ravel().tolist()
    state.update(
        (horizon, recent_panes, last_total, changed_at, last_alarm, alarm_count)
    )
    state.setTimeoutTimestamp(horizon - MIN_EPOCH_SECONDS)


def monitor_stream(
    job: Job, log_df: DataFrame, site: Column, rule: AlarmRule, output: str
) -> DataFrame:
    """Return one row per ``site`` and tick with window totals, a stall flag and ``alarm_no`` (0 if no alarm fired)."""
    df = parse_lines(log_df).select("arrival_ts", site.alias("site"), "status")
    aggregator = WindowAggregator(
        job, df, size=1, slide=1, keys=["site"], measures=outcome_counts(col("status"))
    )
    panes = aggregator.relay(sum_aggregates(["success", "failure"]), output).withColumn(
        "site", site
    )
    return panes.groupBy("site").applyInPandasWithState(
        partial(_update_monitor_state, rule),
        _MONITOR_OUTPUT_SCHEMA,
        _MONITOR_STATE_SCHEMA,
        "append",
        GroupStateTimeout.EventTimeTimeout,
    )


def run_error_alarm(
    spark: SparkSession,
    source: Source | str,
    output: str,
    checkpoint: str,
    run: Run = LIVE,
    *,
    rule: AlarmRule = DEFAULT_RULE,
) -> Job:
    """Evaluate ``rule`` every second on all sites combined, alarm at most once per cooldown, and flag stalled data."""
    with Job(spark, checkpoint, run) as job:
        ticks_df = monitor_stream(
            job, job.read(source, "access_log"), lit("all"), rule, output
        )
        timeline_df = with_action(ticks_df, col("alarm_no") > 0, rule)
        job.to_files(
            timeline_df.select(
                "tick", "success", "failure", "ratio", "action", "stalled"
            ),
            output,
        )
    return job


def run_site_alarms(
    spark: SparkSession,
    source: Source | str,
    output: str,
    checkpoint: str,
    run: Run = LIVE,
    *,
    rule: AlarmRule = DEFAULT_RULE,
) -> Job:
    """Raise alarms per site, with an independent cooldown for each."""
    with Job(spark, checkpoint, run) as job:
        ticks_df = monitor_stream(
            job, job.read(source, "access_log"), col("site"), rule, output
        )
        alarms_df = ticks_df.where(col("alarm_no") > 0)
        job.to_files(
            alarms_df.select("site", "tick", "alarm_no", "success", "failure"), output
        )
    return job
