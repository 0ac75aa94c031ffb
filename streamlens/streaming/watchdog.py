"""A wall-clock watchdog for log feeds.

The first query aggregates each batch into one heartbeat per site. The second keeps a processing-time timer for
each site, which fires even when there is no input.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from datetime import datetime, timedelta
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    timestamp_micros,
    timestamp_millis,
    unix_micros,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from streamlens.sources.sinks import read_folders
from streamlens.sources.streams import Source
from streamlens.streaming.job import LIVE, Job, Mode, Run
from streamlens.streaming.relay import IntermediateTable

FEED_EVENTS_SCHEMA = "site string, event string, lines bigint, last_arrival timestamp, noticed_at timestamp, silent_seconds double"
WHOLE_FEED = "*"

_HEARTBEAT_SCHEMA = "site string, lines bigint, last_arrival bigint"
_EVENTS_SCHEMA = "site string, event string, lines bigint, last_arrival bigint, noticed_at bigint, silent_ms bigint"
_STATE_SCHEMA = "lines bigint, last_arrival bigint, heard_at bigint, stalled boolean"


def _aggregate_heartbeats(lines: DataFrame) -> DataFrame:
    """Compute a batch's line count and latest arrival time, per site and for the whole feed."""
    last_arrival = unix_micros(F.max("arrival_ts")).alias("last_arrival")
    return (
        lines.rollup("site")
        .agg(count("*").alias("lines"), last_arrival)
        .fillna(WHOLE_FEED)
    )


def _build_initial_heartbeats(spark: SparkSession, sites: str | None) -> DataFrame:
    """Build zero-count heartbeats that start the timers for the registered sites and the whole feed."""
    registered_sites = read_folders(spark, [sites] if sites else [], "site string")
    return registered_sites.union(spark.range(1).select(lit(WHOLE_FEED))).withColumn(
        "lines", lit(0)
    )


def _update_watchdog_state(
    patience_ms: int, key: tuple, pulses: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    now = state.getCurrentProcessingTimeMs()
    line_count, last_arrival, last_seen_at, was_stalled = (
        state.get if state.exists else (0, None, now, False)
    )
    if state.hasTimedOut:
        state.update((line_count, last_arrival, last_seen_at, True))
    else:
        heartbeats = pd.concat(pulses)
        arrivals = [
            int(arrival)
            for arrival in (last_arrival, *heartbeats["last_arrival"])
            if pd.notna(arrival)
        ]
        line_count, last_arrival = line_count + int(heartbeats["lines"].sum()), max(
            arrivals, default=None
        )
        state.update((line_count, last_arrival, now, False))
        # Once the feed has delivered data, the per-site timers replace the feed-level timer.
        if key[0] != WHOLE_FEED or not line_count:
            state.setTimeoutDuration(patience_ms)
    if state.hasTimedOut or was_stalled:
        event = {
            "site": key[0],
            "event": "stalled" if state.hasTimedOut else "resumed",
            "lines": line_count,
        }
        yield pd.DataFrame(
            [
                {
                    **event,
                    "last_arrival": last_arrival,
                    "noticed_at": now,
                    "silent_ms": now - last_seen_at,
                }
            ]
        )


def run_stall_watchdog(
    spark: SparkSession,
    source: Source | str,
    output: str,
    checkpoint: str,
    run: Run = LIVE,
    *,
    patience: float = 30.0,
    sites: str | None = None,
) -> Job:
    """Emit ``stalled`` once when a site sends no data for ``patience`` seconds, and ``resumed`` when it recovers.

    Sites in the ``sites`` registry are monitored from the first launch, and all others from their first line.
    A feed that has never delivered a line is reported under the site ``*``.
    """
    if run.mode is not Mode.LIVE:
        raise ValueError("the watchdog measures real time and can only run live")
    with Job(spark, checkpoint, run) as job:
        heartbeat_table = IntermediateTable(job)

        def write_heartbeats(batch_df: DataFrame, batch_id: int) -> None:
            if batch_id == 0:
                heartbeat_table.append(
                    _aggregate_heartbeats(batch_df).unionByName(
                        _build_initial_heartbeats(spark, sites),
                        allowMissingColumns=True,
                    ),
                    batch_id,
                )
            elif not batch_df.isEmpty():
                heartbeat_table.append(_aggregate_heartbeats(batch_df), batch_id)

        job.for_each_batch(
            job.read(source, "access_log").drop("seq", "line"),
            write_heartbeats,
            "pulses",
            ticking=True,
        )
        heartbeats = heartbeat_table.stream(_HEARTBEAT_SCHEMA)
        events = heartbeats.groupBy("site").applyInPandasWithState(
            partial(_update_watchdog_state, round(patience * 1000)),
            _EVENTS_SCHEMA,
            _STATE_SCHEMA,
            "append",
            GroupStateTimeout.ProcessingTimeTimeout,
        )
        output_df = events.select(
            "site",
            "event",
            "lines",
            timestamp_micros("last_arrival").alias("last_arrival"),
            timestamp_millis("noticed_at").alias("noticed_at"),
            (col("silent_ms") / 1000).alias("silent_seconds"),
        )
        # Partition the output to avoid writing a file for each of the many empty batches.
        job.to_files(output_df, output, partition_by=["event"])
    return job


def is_idle_for(job: Job, seconds: float) -> bool:
    """Return whether the timers were checked more than ``seconds`` after the last heartbeats were processed."""
    batches = [
        progress
        for progress in job.queries[-1].recentProgress
        if "addBatch" in progress.durationMs
    ]
    if not batches:
        return False
    last_input_batch = next(
        (progress for progress in reversed(batches) if progress.numInputRows),
        batches[0],
    )
    elapsed = datetime.fromisoformat(batches[-1].timestamp) - datetime.fromisoformat(
        last_input_batch.timestamp
    )
    return elapsed > timedelta(
        seconds=seconds, milliseconds=last_input_batch.batchDuration
    )
