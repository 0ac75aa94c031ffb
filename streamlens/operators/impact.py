"""Impact analysis of alarm windows: failing URLs and affected sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    explode,
    lit,
    sequence,
    struct,
    unix_seconds,
    when,
)

from streamlens.functions.access_log import is_failure
from streamlens.functions.ticks import (
    MICROS_PER_SECOND,
    MINUTE,
    bucket_start,
    floor_to,
    micros_between,
)
from streamlens.operators.ranking import TOP_K, top_k
from streamlens.operators.sessions import SESSION_GAP
from streamlens.operators.windows import WINDOW_SECONDS
from streamlens.sources.scratch import materialize


def join_lines_to_alarms(
    lines: DataFrame, alarms: DataFrame, before: int, after: int
) -> DataFrame:
    """Range-join each alarm ``tick`` to the lines arriving in ``[tick - before, tick + after)``.

    The alarms' minute buckets are materialized first so that Spark has their size statistics and can
    broadcast them, instead of shuffling the whole log by minute.
    """
    start = col("tick") - before
    end = col("tick") + after
    alarm_minutes = alarms.withColumn(
        "minute", explode(sequence(floor_to(start, MINUTE), end - 1, lit(MINUTE)))
    )
    bucketed_lines = lines.withColumn("minute", bucket_start("arrival_ts", MINUTE))
    joined = bucketed_lines.join(materialize(alarm_minutes, "alarms"), "minute")
    return joined.filter(unix_seconds("arrival_ts").between(start, end - 1))


def failing_urls(
    lines: DataFrame, alarms: DataFrame, window: int = WINDOW_SECONDS, k: int = TOP_K
) -> DataFrame:
    """Return the ``k`` URLs with the most server errors in each alarm's window."""
    by_url = join_lines_to_alarms(lines, alarms, window, 0).groupBy(
        "tick", "site", "url"
    )
    counts = by_url.agg(
        count_if(is_failure(col("status"))).alias("failure"),
        count("*").alias("requests"),
    )
    ranked = top_k(
        counts.filter(col("failure") > 0), ["tick"], ["site", "url"], k, score="failure"
    )
    return ranked.select("tick", "rank", "site", "url", "failure", "requests")


def session_impact(
    lines: DataFrame,
    alarms: DataFrame,
    window: int = WINDOW_SECONDS,
    gap: int = SESSION_GAP,
) -> DataFrame:
    """Count the sessions per alarm window that were ``active``, saw an error (``hit``) or ended on one (``lost``).

    A window no longer than the session gap contains at most one session per IP, and looking ahead by one gap
    shows whether that session continued. This avoids sessionizing the rest of the log.
    """
    if window > gap:
        raise ValueError("the alarm window must not be longer than the session gap")
    in_window = unix_seconds("arrival_ts") < col("tick")
    failed = is_failure(col("status"))
    visitors = (
        join_lines_to_alarms(lines, alarms, window, gap)
        .groupBy("tick", "ip")
        .agg(
            F.max(
                when(in_window, struct("arrival_ts", "seq", failed.alias("failed")))
            ).alias("last"),
            bool_or(in_window & failed).alias("hit"),
            F.min(when(~in_window, col("arrival_ts"))).alias("next_ts"),
        )
    )
    ended = col("next_ts").isNull() | (
        micros_between("last.arrival_ts", "next_ts") > gap * MICROS_PER_SECOND
    )
    return visitors.groupBy("tick").agg(
        count("last").alias("active"),
        count_if("hit").alias("hit"),
        count_if(col("last.failed") & ended).alias("lost"),
    )
