"""Per-minute dashboard metrics computed in a single pass over a log stream."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, lead, least, lit, when

from streamlens.functions.access_log import status_class
from streamlens.functions.rows import unpivot_values
from streamlens.functions.ticks import MINUTE
from streamlens.operators.health import DEFAULT_RULE, AlarmRule, with_verdict
from streamlens.operators.parsing import referrer_or_null, parse_lines
from streamlens.operators.ranking import rank_panes
from streamlens.operators.sessions import SESSION_GAP
from streamlens.operators.windows import sum_active_intervals, tick_table, window_sums
from streamlens.sources.streams import Source
from streamlens.streaming.job import LIVE, Job, Run
from streamlens.streaming.panes import WindowAggregator

DASHBOARD_SCHEMA = (
    "tick bigint, n_lines bigint, success bigint, failure bigint, verdict string, top_referrer string,"
    " live_sessions bigint"
)


def _totals(status_df: DataFrame, ticks: range, window: int) -> DataFrame:
    n, value = col("n"), col("value")
    measures = {
        "n_lines": n,
        "success": when(value == "Success", n),
        "failure": when(value == "Failure", n),
    }
    return window_sums(
        status_df.withColumns(measures), [], list(measures), window, ticks.step, ticks
    )


def _count_live_sessions(ip_df: DataFrame, ticks: range, gap: int) -> DataFrame:
    """Count active sessions per tick. Each pane keeps an IP active until the gap expires or its next pane starts."""
    pane = col("pane")
    next_pane = lead(pane).over(Window.partitionBy("value").orderBy(pane))
    intervals_df = ip_df.withColumns(
        {"start": pane, "end": least(next_pane, pane + gap), "live_sessions": lit(1)}
    )
    return sum_active_intervals(intervals_df, "live_sessions", ticks)


def _build_dashboard_rows(
    panes: DataFrame, ticks: range, rule: AlarmRule, gap: int
) -> DataFrame:
    status_df, referrer_df, ip_df = (
        panes.filter(col("facet") == name) for name in ("class", "referrer", "ip")
    )
    recent_referrer_df = referrer_df.filter(col("pane") > ticks.start - rule.window)
    top_referrer_df = rank_panes(
        recent_referrer_df,
        "value",
        size=rule.window,
        slide=ticks.step,
        k=1,
        ticks=ticks,
    )
    dashboard_df = (
        tick_table(panes.sparkSession, ticks)
        .join(_totals(status_df, ticks, rule.window), "tick", "left")
        .join(
            top_referrer_df.select("tick", col("value").alias("top_referrer")),
            "tick",
            "left",
        )
        .join(_count_live_sessions(ip_df, ticks, gap), "tick", "left")
    )
    return with_verdict(dashboard_df.fillna(0), rule).drop("ratio")


def run_dashboard(
    spark: SparkSession,
    source: Source | str,
    output: str,
    checkpoint: str,
    run: Run = LIVE,
    *,
    slide: int = MINUTE,
    gap: int = SESSION_GAP,
    rule: AlarmRule = DEFAULT_RULE,
) -> Job:
    """Publish one row per minute with totals, health status, the top referrer and the active session count.

    Each line is parsed once and counted by status class, referrer and IP in a single shared aggregation.
    """
    if gap % slide:
        raise ValueError("the session gap must be a multiple of the slide")
    facets = {
        "class": status_class(col("status")),
        "referrer": referrer_or_null(),
        "ip": col("ip"),
    }
    with Job(spark, checkpoint, run, interval=10) as job:
        df = parse_lines(job.read(source, "access_log")).select(
            "arrival_ts", unpivot_values("facet", "value", facets)
        )
        aggregator = WindowAggregator(
            job,
            df.dropna(),
            size=max(gap, rule.window),
            slide=slide,
            keys=["facet", "value"],
        )
        aggregator.publish(partial(_build_dashboard_rows, rule=rule, gap=gap), output)
    return job
