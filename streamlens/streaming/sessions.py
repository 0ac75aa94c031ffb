"""Sessionization of a log stream.

Each batch is pre-aggregated into session fragments and merged with the open sessions, using the same operators as
for stored logs. Unlike per-key streaming state, this never sends all lines of a hot IP address to a single task.
Most open sessions are idle in any given batch and are carried over to the next without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, unix_seconds, when

from streamlens.functions.ticks import bucket_start, next_tick, tick_after
from streamlens.operators.parsing import (
    ALLOWED_DELAY,
    is_late,
    filter_timestamped_lines,
    well_formed_lines,
)
from streamlens.operators.sessions import (
    CLICK_COLUMNS,
    MAX_CLICKS,
    SESSION_GAP,
    SESSION_VIEW,
    expiry_tick,
    build_session_fragments,
    is_live,
    lines_with_placeholders,
    merge_fragments,
    merge_sessions,
    number_sessions,
    query_sessions,
    session_progress,
    sessionize,
    with_clickstream,
)
from streamlens.operators.skew import split_by_changed_keys
from streamlens.sources.sinks import (
    INITIAL_BATCH,
    BatchTable,
    SnapshotTable,
    append_batch,
    read_result,
)
from streamlens.sources.streams import Source
from streamlens.sources.tables import SCHEMAS
from streamlens.streaming.carry import CarryoverState
from streamlens.streaming.job import MIN_EPOCH_SECONDS, LIVE, Job, Run, cached
from streamlens.streaming.repeats import with_deduplication

LIVE_SESSIONS_SQL = (
    f"SELECT ip, session_length, clickstream, statuses.* FROM {SESSION_VIEW}"
)

SESSION_UPDATES_SCHEMA = (
    "ip string, tick bigint, first_ts timestamp, session_length bigint, clickstream array<string>,"
    " success bigint, error bigint, other bigint"
)
SESSION_LIFETIMES_SCHEMA = "ip string, first_ts timestamp, last_ts timestamp, session_length bigint, expired_tick bigint"
EVENT_TIME_SESSIONS_SCHEMA = (
    "site string, ip string, first_ts timestamp, last_ts timestamp, session_length bigint,"
    " clickstream array<string>, error bigint"
)


def _latest_activity_seconds() -> Column:
    return unix_seconds(F.max("last_ts"))


def _merge_and_save_sessions(
    state: CarryoverState,
    open_sessions: DataFrame,
    fragments: DataFrame,
    merge: Callable[[DataFrame], DataFrame],
    batch_id: int,
) -> DataFrame:
    """Merge new fragments into the open sessions of the same IPs and save them along with the unchanged sessions."""
    if state.horizon(batch_id) == MIN_EPOCH_SECONDS:
        return state.save(merge(open_sessions.unionByName(fragments)), batch_id)
    with cached(fragments):
        changed_df, unchanged_df = split_by_changed_keys(
            open_sessions, fragments, by="ip"
        )
        return state.save(
            merge(changed_df.unionByName(fragments)).unionByName(unchanged_df), batch_id
        )


def run_session_tracking(
    spark: SparkSession,
    source: Source | str,
    output: str,
    checkpoint: str,
    run: Run = LIVE,
    *,
    sql: str = LIVE_SESSIONS_SQL,
    gap: int = SESSION_GAP,
    max_clicks: int = MAX_CLICKS,
    step: int = 10,
    drop_malformed: bool = False,
) -> Job:
    """After every batch, expose all live sessions as a SQL view and publish the result of ``sql``.

    The view shows the sessions as of the first multiple of ``step`` seconds after the latest arrival.
    Malformed lines share one placeholder session unless they are dropped. Snapshots are written to ``output``.
    """
    parse = well_formed_lines if drop_malformed else lines_with_placeholders
    merge = partial(merge_sessions, gap=gap, max_clicks=max_clicks)
    with Job(spark, checkpoint, run, interval=10) as job:
        state = CarryoverState(job)
        result_table = SnapshotTable(spark, output)
        # Query an empty input to fail fast on invalid SQL and to give readers an initial result.
        empty_sessions = sessionize(
            parse(spark.createDataFrame([], SCHEMAS["access_log"]).limit(0))
        )
        initial_result = query_sessions(empty_sessions, sql)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            fragments = build_session_fragments(
                batch_df, width=gap, max_clicks=max_clicks
            )
            open_sessions = state.rows(fragments, batch_id).filter(
                is_live(state.horizon(batch_id), gap)
            )
            sessions = _merge_and_save_sessions(
                state, open_sessions, fragments, merge, batch_id
            )
            latest_arrival = (
                state.advance(sessions, _latest_activity_seconds(), batch_id)
                + run.disorder
            )
            live_sessions = with_clickstream(
                sessions.filter(is_live(tick_after(latest_arrival, step), gap))
            )
            result_table.replace(query_sessions(live_sessions, sql), batch_id)

        if not result_table.ids():
            result_table.replace(initial_result, INITIAL_BATCH)
        job.for_each_batch(
            parse(job.read(source, "access_log")).select(*CLICK_COLUMNS),
            process_batch,
            ticking=True,
        )
    return job


def _compute_session_bounds(grouped: GroupedData) -> DataFrame:
    session_length = F.sum("session_length").alias("session_length")
    merged_df = grouped.agg(
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        session_length,
    )
    return merged_df.select("ip", "first_ts", "last_ts", "session_length")


def run_session_expiry(
    spark: SparkSession,
    source: Source | str,
    output: str,
    checkpoint: str,
    run: Run = LIVE,
    *,
    gap: int = SESSION_GAP,
    step: int = 10,
    run_on: int = 900,
) -> Job:
    """Move sessions from the snapshots in ``output/live`` to ``output/ended`` as they expire, even without new input.

    A session expires at the first multiple of ``step`` seconds that is more than ``gap`` after its last line.
    Malformed lines share one placeholder IP. When the job finishes, its clock advances another ``run_on`` seconds.
    """
    expiry = expiry_tick(gap, step)
    with Job(spark, checkpoint, run, interval=10) as job:
        state = CarryoverState(job)
        live_table = SnapshotTable(spark, f"{output}/live")

        def publish(sessions: DataFrame, since: int, until: int, batch_id: int) -> None:
            expired_df = sessions.filter(expiry.between(since + 1, until)).withColumn(
                "expired_tick", expiry
            )
            append_batch(expired_df, f"{output}/ended", batch_id)
            live_table.replace(sessions.filter(expiry > until), batch_id)

        def merge(df: DataFrame) -> DataFrame:
            return _compute_session_bounds(
                number_sessions(df, gap=gap).groupBy("ip", "session")
            )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            fragments = _compute_session_bounds(
                batch_df.groupBy("ip", bucket_start("first_ts", gap))
            )
            open_sessions = state.rows(fragments, batch_id).filter(
                expiry > state.horizon(batch_id)
            )
            sessions = _merge_and_save_sessions(
                state, open_sessions, fragments, merge, batch_id
            )
            publish(
                sessions,
                MIN_EPOCH_SECONDS,
                state.advance(sessions, _latest_activity_seconds(), batch_id),
                batch_id,
            )

        bounds = [col("arrival_ts").alias(name) for name in ("first_ts", "last_ts")]
        lines = lines_with_placeholders(job.read(source, "access_log"))
        job.for_each_batch(
            lines.select("ip", *bounds, lit(1).alias("session_length")),
            process_batch,
            ticking=True,
        )
        if job.finishing:
            state.flush(publish, until=state.horizon() + run.disorder + run_on)
    return job


def read_session_lifetimes(spark: SparkSession, output: str) -> DataFrame:
    """Return one row per session from :func:`run_session_expiry`, as of its last completed batch.

    Live sessions have a null ``expired_tick``.
    """
    live_table = SnapshotTable(spark, f"{output}/live")
    latest_ids = live_table.ids()[-1:]
    expired_df = read_result(
        spark, f"{output}/ended", f"{SESSION_LIFETIMES_SCHEMA}, batch bigint"
    )
    committed_df = expired_df.filter(
        col("batch") <= max(latest_ids, default=INITIAL_BATCH)
    ).drop("batch")
    return committed_df.unionByName(
        live_table.read(latest_ids, SESSION_LIFETIMES_SCHEMA)
    )


def run_session_updates(
    spark: SparkSession,
    source: Source | str,
    output: str,
    checkpoint: str,
    run: Run = LIVE,
    *,
    gap: int = SESSION_GAP,
    max_clicks: int = MAX_CLICKS,
    step: int = 10,
) -> Job:
    """Every ``step`` seconds, append the state of each session with new activity to a change log."""
    if step > gap:
        raise ValueError("updates must not be further apart than the session gap")
    with Job(spark, checkpoint, run, interval=10) as job:
        state = CarryoverState(job)
        tick = col("tick")
        fragment_tick = next_tick("last_ts", step)
        # A session's emitted history is compacted into one state row, with a sentinel tick that sorts first.
        history_tick = lit(MIN_EPOCH_SECONDS)

        def publish(
            per_tick_df: DataFrame, since: int, until: int, batch_id: int
        ) -> None:
            if since > MIN_EPOCH_SECONDS:
                per_tick_df, _ = split_by_changed_keys(
                    per_tick_df, per_tick_df.filter(tick > since), by="ip"
                )
            updates = session_progress(
                per_tick_df.filter(tick <= until), gap, max_clicks
            )
            append_batch(updates.filter(tick > since).drop("last_ts"), output, batch_id)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            since = state.horizon(batch_id)
            fragments = build_session_fragments(
                batch_df, width=step, max_clicks=max_clicks
            )
            # Late lines whose tick has already been emitted go into the next update.
            fragments = fragments.withColumn(
                "tick", greatest(fragment_tick, lit(tick_after(since, step)))
            )
            state_df = state.rows(fragments, batch_id)
            is_emitted = tick <= since

            def merge(df: DataFrame) -> DataFrame:
                history_df = merge_sessions(
                    df.filter(is_emitted), gap=gap, max_clicks=max_clicks
                )
                pending_df = merge_fragments(
                    df.filter(~is_emitted), ["ip", "tick"], max_clicks
                )
                return pending_df.unionByName(
                    history_df.filter(is_live(since, gap)).withColumn(
                        "tick", history_tick
                    )
                )

            open_sessions = state_df.filter(
                (tick == history_tick) & is_live(since, gap)
            )
            per_tick_df = _merge_and_save_sessions(
                state,
                open_sessions,
                state_df.filter(tick > history_tick).unionByName(fragments),
                merge,
                batch_id,
            )
            until = state.advance(per_tick_df, _latest_activity_seconds(), batch_id)
            publish(per_tick_df, since, until, batch_id)

        lines = well_formed_lines(job.read(source, "access_log")).select(*CLICK_COLUMNS)
        job.for_each_batch(lines, process_batch, ticking=True)
        if job.finishing:
            state.flush(publish)
    return job


def run_event_time_sessions(
    spark: SparkSession,
    source: Source | str,
    output: str,
    checkpoint: str,
    run: Run = LIVE,
    *,
    gap: int = SESSION_GAP,
    max_clicks: int = MAX_CLICKS,
    allowed_delay: int = ALLOWED_DELAY,
) -> Job:
    """Build event-time sessions per site and IP address and write them to ``output/sessions``.

    A line within the allowed delay may extend or merge sessions; later lines go to ``output/late``.
    A session is written once no on-time line can still affect it. A finishing run defers writing each batch's closed
    sessions to the next step, so those of the last batch are written in a single pass with the ones still open.
    """
    session_keys = ["site", "ip"]
    closes_at = unix_seconds("last_ts") + gap + allowed_delay
    merge = partial(merge_sessions, by=session_keys, gap=gap, max_clicks=max_clicks)
    with Job(spark, checkpoint, run, interval=10) as job:
        state = CarryoverState(job)
        is_late_line = is_late(allowed_delay)

        def publish(sessions: DataFrame, since: int, until: int, batch_id: int) -> None:
            closed_sessions = sessions.filter(
                (closes_at >= since) & (closes_at < until)
            )
            append_batch(
                with_clickstream(closed_sessions), f"{output}/sessions", batch_id
            )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            append_batch(
                batch_df.filter(is_late_line).drop("ip", "url", "status"),
                f"{output}/late",
                batch_id,
            )
            since = state.horizon(batch_id)
            fragments = build_session_fragments(
                batch_df.filter(~is_late_line),
                session_keys,
                gap,
                max_clicks,
                "event_ts",
            )
            state_df = state.rows(fragments, batch_id)
            if job.finishing and batch_id > 0:
                publish(state_df, MIN_EPOCH_SECONDS, since, batch_id - 1)
            sessions = _merge_and_save_sessions(
                state, state_df.filter(closes_at >= since), fragments, merge, batch_id
            )
            until = state.advance(batch_df, unix_seconds(F.max("arrival_ts")), batch_id)
            if not job.finishing:
                # A line delivered after its session was written forms a separate session, which is emitted immediately.
                publish(sessions, MIN_EPOCH_SECONDS, until, batch_id)

        def publish_remaining(
            sessions: DataFrame, since: int, until: int, batch_id: int
        ) -> None:
            # The last batch's closed sessions are already written if it ran before the job started finishing.
            already_written = (
                state.notes.ids()[-1] in BatchTable(spark, f"{output}/sessions").ids()
            )
            publish(
                sessions,
                since if already_written else MIN_EPOCH_SECONDS,
                until,
                batch_id,
            )

        lines = filter_timestamped_lines(job.read(source, "access_log")).select(
            "seq",
            "arrival_ts",
            "event_ts",
            *session_keys,
            "url",
            "status",
            when(is_late_line, col("line")).alias("line"),
        )
        job.for_each_batch(
            lines, with_deduplication(job, "seq", process_batch), ticking=True
        )
        if job.finishing:
            state.flush(publish_remaining)
    return job
