"""Sessionization: order a visitor's log lines by ``(time, seq)`` and split wherever inactivity exceeds the gap.

A single gateway IP can account for a large share of all lines, so no step sorts all of an IP's lines in
one task. Lines are first pre-aggregated into *fragments*: summaries of lines that are within one gap of each
other and therefore belong to the same session. Only fragments are sorted per IP.

A fragment has the same schema as a full session: ``first_ts``, ``last_ts``, the ``COUNTERS`` and ``clicks``
(its first URLs with their timestamps and sequence numbers). Stored sessions can thus be merged with new fragments.
"""

from __future__ import annotations

import threading
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    flatten,
    lead,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    sort_array,
    stack,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)

from streamlens.functions.access_log import MALFORMED, is_failure, is_success
from streamlens.functions.ticks import (
    MICROS_PER_SECOND,
    bucket_start,
    floor_to,
    micros_between,
    next_tick,
)
from streamlens.operators.parsing import parse_lines
from streamlens.operators.windows import (
    in_tick_range,
    clip_spans,
    sum_active_intervals,
    explode_spans,
    sum_aggregates,
    tick_table,
)

# A session expires after 30 minutes of inactivity and retains its first ten URLs.
SESSION_GAP = 1800
MAX_CLICKS = 10
SESSION_VIEW = "sessionData"
# A fragment aggregates at most 2**RUN_BITS lines.
RUN_BITS = 16

ADDRESS_KEYS = ("ip",)
CLICK_COLUMNS = ("ip", "arrival_ts", "seq", "url", "status")
STATUS_COUNTERS = ("success", "error", "other")
COUNTERS = ("session_length", *STATUS_COUNTERS)

_VIEW_LOCK = threading.Lock()


def lines_with_placeholders(log: DataFrame) -> DataFrame:
    """Parse every row, filling in a placeholder IP and URL for malformed lines."""
    return parse_lines(log).fillna(MALFORMED, ["ip", "url"])


def build_session_fragments(
    lines: DataFrame,
    by: Sequence[str] = ADDRESS_KEYS,
    width: int = SESSION_GAP,
    max_clicks: int = MAX_CLICKS,
    ts: str = "arrival_ts",
) -> DataFrame:
    """Aggregate lines by visitor, ``width``-second bucket and run (a bounded chunk of an input partition).

    ``width`` must not exceed the session gap. Runs cap group size whether skew comes from an IP, a timestamp or a
    duplicated row, and leave small groups intact. Each group is fully aggregated to one row before the shuffle.
    """
    status = col("status")
    clicks = lines.select(
        *by, col(ts).alias("ts"), "seq", "url", "status"
    ).sortWithinPartitions(*by, "ts", "seq")
    # Sorting first makes run boundaries deterministic across task retries.
    runs = clicks.withColumn("run", shiftright(monotonically_increasing_id(), RUN_BITS))
    return (
        runs.groupBy(*by, bucket_start("ts", width).alias("bucket"), "run")
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.count("*").alias("session_length"),
            count_if(is_success(status)).alias("success"),
            count_if(is_failure(status)).alias("error"),
            count_if(~is_success(status) & ~is_failure(status)).alias("other"),
            F.slice(
                sort_array(collect_list(struct("ts", "seq", "url"))), 1, max_clicks
            ).alias("clicks"),
        )
        .drop("bucket", "run")
    )


def number_sessions(
    parts: DataFrame, by: Sequence[str] = ADDRESS_KEYS, gap: int = SESSION_GAP
) -> DataFrame:
    """Add a per-visitor ``session`` number to fragments that span ``first_ts`` to ``last_ts`` and may overlap."""
    visitor_window = Window.partitionBy(*by).orderBy("first_ts")
    prev_max_ts = F.max("last_ts").over(
        visitor_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = parts.withColumn(
        "cut", micros_between(prev_max_ts, "first_ts") > gap * MICROS_PER_SECOND
    )
    return flagged.withColumn("session", count_if("cut").over(visitor_window)).drop(
        "cut"
    )


def merge_fragments(
    parts: DataFrame, group_cols: Sequence[str], max_clicks: int = MAX_CLICKS
) -> DataFrame:
    """Merge each group's fragments into one."""
    # The first max_clicks clicks all fall in the earliest max_clicks fragments, so only those are collected.
    first_click_window = Window.partitionBy(*group_cols).orderBy(
        "first_ts", col("clicks")[0]["seq"]
    )
    ranked = parts.withColumn("place", row_number().over(first_click_window))
    earliest_clicks = flatten(
        collect_list(when(col("place") <= max_clicks, col("clicks")))
    )
    return ranked.groupBy(*group_cols).agg(
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        *sum_aggregates(COUNTERS),
        F.slice(sort_array(earliest_clicks), 1, max_clicks).alias("clicks"),
    )


def merge_sessions(
    parts: DataFrame,
    by: Sequence[str] = ADDRESS_KEYS,
    gap: int = SESSION_GAP,
    max_clicks: int = MAX_CLICKS,
) -> DataFrame:
    """Merge fragments, or existing sessions and new fragments, into full sessions."""
    return merge_fragments(
        number_sessions(parts, by, gap), [*by, "session"], max_clicks
    ).drop("session")


def sessionize(
    lines: DataFrame,
    by: Sequence[str] = ADDRESS_KEYS,
    gap: int = SESSION_GAP,
    max_clicks: int = MAX_CLICKS,
    ts: str = "arrival_ts",
) -> DataFrame:
    """Return one row per session, with its start and end times, counters and the ``clickstream`` of its first URLs."""
    return with_clickstream(
        merge_sessions(
            build_session_fragments(lines, by, gap, max_clicks, ts), by, gap, max_clicks
        )
    )


def with_clickstream(sessions: DataFrame) -> DataFrame:
    """Replace ``clicks`` with ``clickstream``, an array of their URLs."""
    return sessions.withColumn("clickstream", col("clicks.url")).drop("clicks")


def session_totals(
    lines: DataFrame, gap: int = SESSION_GAP, **measures: tuple[Column, Column]
) -> DataFrame:
    """Return each session's start and end times, ``session_length`` and extra measures, without a clickstream.

    Each measure is a pair: a partial aggregate over lines, and a final aggregate that merges the partial results.
    Lines are pre-aggregated before the shuffle, which makes this cheaper than :func:`sessionize`.
    """
    measures = {
        "first_ts": (F.min("arrival_ts"), F.min("first_ts")),
        "last_ts": (F.max("arrival_ts"), F.max("last_ts")),
        "session_length": (F.count("*"), F.sum("session_length")),
        **measures,
    }
    buckets = lines.groupBy("ip", bucket_start("arrival_ts", gap))
    parts = buckets.agg(
        *[partial_agg.alias(name) for name, (partial_agg, _) in measures.items()]
    )
    sessions = number_sessions(parts, gap=gap).groupBy("ip", "session")
    return sessions.agg(
        *[final_agg.alias(name) for name, (_, final_agg) in measures.items()]
    ).drop("session")


def duration_seconds() -> Column:
    """Return the seconds between a session's first and last line."""
    return micros_between("first_ts", "last_ts") / MICROS_PER_SECOND


def tick_fragments(
    parts: DataFrame, step: int, max_clicks: int = MAX_CLICKS
) -> DataFrame:
    """Assign each fragment to the first ``tick`` after its last line, then merge them per IP and tick."""
    return merge_fragments(
        parts.withColumn("tick", next_tick("last_ts", step)), ["ip", "tick"], max_clicks
    )


def session_progress(
    per_tick: DataFrame, gap: int = SESSION_GAP, max_clicks: int = MAX_CLICKS
) -> DataFrame:
    """Return each session's cumulative state at every tick that updated it, given :func:`tick_fragments` output."""
    running_window = (
        Window.partitionBy("ip", "session")
        .orderBy("tick")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # Each tick appends only the URLs that still fit within max_clicks, which bounds the running list.
    remaining_slots = max_clicks - (
        F.sum("session_length").over(running_window) - col("session_length")
    )
    new_urls = when(col("room") > 0, F.slice("clicks.url", 1, col("room").cast("int")))
    return (
        number_sessions(per_tick, gap=gap)
        .withColumn("room", remaining_slots)
        .select(
            "ip",
            "tick",
            F.min("first_ts").over(running_window).alias("first_ts"),
            "last_ts",
            *[
                F.sum(counter).over(running_window).alias(counter)
                for counter in COUNTERS
            ],
            flatten(collect_list(new_urls).over(running_window)).alias("clickstream"),
        )
    )


def snapshots(
    lines: DataFrame, ticks: range, gap: int = SESSION_GAP, max_clicks: int = MAX_CLICKS
) -> DataFrame:
    """Return the live sessions ``as_of`` each tick, including idle ones, using only lines that arrived before it."""
    step = ticks.step
    if step > gap:
        raise ValueError("snapshots must not be further apart than the session gap")
    per_tick = tick_fragments(
        build_session_fragments(lines, width=step, max_clicks=max_clicks),
        step,
        max_clicks,
    )
    next_update_tick = lead("tick").over(Window.partitionBy("ip").orderBy("tick"))
    versions = session_progress(per_tick, gap, max_clicks).withColumns(
        {
            "first_tick": col("tick"),
            "last_tick": least(next_update_tick, expiry_tick(gap, step)) - step,
        }
    )
    return explode_spans(clip_spans(versions, ticks), step).withColumnRenamed(
        "tick", "as_of"
    )


def expiry_tick(gap: int, step: int) -> Column:
    """Return the first tick at which a session is no longer live."""
    return floor_to(unix_seconds("last_ts") + gap, step) + step


def is_live(as_of: int, gap: int = SESSION_GAP) -> Column:
    """Return whether a session's last line is at most ``gap`` seconds before epoch second ``as_of``."""
    return unix_seconds("last_ts") >= as_of - gap


def live_sessions_at(
    lines: DataFrame, as_of: int, gap: int = SESSION_GAP, max_clicks: int = MAX_CLICKS
) -> DataFrame:
    """Return the sessions that were live at epoch second ``as_of``."""
    prior_lines = lines.filter(col("arrival_ts") < timestamp_seconds(lit(as_of)))
    return sessionize(prior_lines, gap=gap, max_clicks=max_clicks).filter(
        is_live(as_of, gap)
    )


def live_counts(lines: DataFrame, ticks: range, gap: int = SESSION_GAP) -> DataFrame:
    """Count the sessions ``live`` at each tick, and those ``started`` and ``expired`` since the previous tick."""
    step = ticks.step
    start = next_tick("first_ts", step).alias("start")
    end = expiry_tick(gap, step).alias("end")
    lifetimes = (
        session_totals(lines, gap).groupBy(start, end).agg(F.count("*").alias("live"))
    )
    count = col("live")
    zero = lit(0).cast("bigint")
    events = lifetimes.select(
        stack(lit(2), "start", count, zero, "end", zero, count).alias(
            "tick", "started", "expired"
        )
    )
    combined = (
        tick_table(lines.sparkSession, ticks)
        .unionByName(
            sum_active_intervals(lifetimes, "live", ticks), allowMissingColumns=True
        )
        .unionByName(
            events.filter(in_tick_range(col("tick"), ticks)), allowMissingColumns=True
        )
    )
    return combined.groupBy("tick").agg(*sum_aggregates(["live", "started", "expired"]))


def query_sessions(
    sessions: DataFrame, sql: str, view_name: str = SESSION_VIEW
) -> DataFrame:
    """Register the sessions as a temporary view and run ``sql`` against it.

    The view has ``ip``, ``first_ts``, ``last_ts``, ``session_length``, the array ``clickstream`` and the
    struct ``statuses`` with ``success``, ``error`` and ``other``.
    """
    statuses = struct(*STATUS_COUNTERS).alias("statuses")
    view_df = sessions.select(
        "ip", "first_ts", "last_ts", "session_length", "clickstream", statuses
    )
    # Two jobs in one Spark session must not resolve their statements against each other's view.
    with _VIEW_LOCK:
        view_df.createOrReplaceTempView(view_name)
        return sessions.sparkSession.sql(sql)
