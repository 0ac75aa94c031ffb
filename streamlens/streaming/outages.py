"""Per-second outage monitoring. Windows keep sliding and stalls are flagged even when no input arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    lag,
    sort_array,
    struct,
    when,
)

from streamlens.functions.access_log import outcome_counts
from streamlens.operators.health import DEFAULT_RULE
from streamlens.operators.parsing import referrer_or_null, parse_lines
from streamlens.operators.ranking import TOP_K, rank_panes
from streamlens.operators.windows import sum_aggregates, tick_table
from streamlens.sources.streams import Source
from streamlens.streaming.job import LIVE, Job, Run
from streamlens.streaming.panes import WindowAggregator

OUTAGE_TIMELINE_SCHEMA = (
    "tick bigint, last_arrival timestamp, success bigint, failure bigint, stalled boolean,"
    " top_referrers array<string>, changed_at bigint"
)


def _totals(
    panes: DataFrame, ticks: range, prev_report: DataFrame, size: int
) -> DataFrame:
    """Compute each tick's window totals, ``last_arrival`` and ``changed_at``, continuing from the previous tick's row.

    The unpartitioned window sorts only one row per second, regardless of traffic volume.
    """
    tick = col("tick")
    tick_window = Window.orderBy("tick")
    combined = panes.withColumnRenamed("pane", "tick")
    for df in (
        prev_report.select("tick", "last_arrival", "changed_at"),
        tick_table(panes.sparkSession, ticks),
    ):
        combined = combined.unionByName(df, allowMissingColumns=True)
    max_aggs = {name: F.max(name) for name in ("last_arrival", "changed_at")}
    per_second = combined.groupBy(tick).agg(
        *sum_aggregates(["success", "failure"]),
        *[agg.alias(name) for name, agg in max_aggs.items()],
    )
    sliding_window = tick_window.rangeBetween(1 - size, 0)
    window_totals = per_second.withColumns(
        {name: F.sum(name).over(sliding_window) for name in ("success", "failure")}
    )

    total = col("success") + col("failure")
    change_tick = when(total != lag(total, default=0).over(tick_window), tick)
    # With no previous row, treat the total as zero one second before the first tick.
    baseline_tick = when(lag(tick).over(tick_window).isNull(), tick - 1)
    changed_at = when(
        tick >= ticks.start, coalesce(change_tick, baseline_tick)
    ).otherwise(col("changed_at"))
    with_changes = window_totals.withColumn("changed_at", changed_at)
    return with_changes.withColumns(
        {name: agg.over(tick_window) for name, agg in max_aggs.items()}
    ).filter(tick >= ticks.start)


def run_outage_monitor(
    spark: SparkSession,
    source: Source | str,
    output: str,
    checkpoint: str,
    run: Run = LIVE,
    *,
    size: int = DEFAULT_RULE.window,
    stall_after: int = DEFAULT_RULE.stall_after,
    k: int = TOP_K,
    run_on: int = 600,
) -> Job:
    """Publish the totals, the stall flag and the top referrers every second, with or without new lines.

    In ``FINISH`` mode, ticks are emitted until ``run_on`` seconds after the latest arrival.
    """

    def build_report(panes: DataFrame, ticks: range) -> DataFrame:
        prev_report = aggregator.last_report(output, OUTAGE_TIMELINE_SCHEMA).filter(
            col("tick") == ticks.start - 1
        )
        ranked = rank_panes(
            panes.dropna(subset="referrer"), "referrer", size=size, k=k, ticks=ticks
        )
        top_referrers = ranked.groupBy("tick").agg(
            sort_array(collect_list(struct("rank", "referrer"))).alias("ranked")
        )
        derived_cols = {
            "stalled": col("tick") - col("changed_at") > stall_after,
            "top_referrers": coalesce("ranked.referrer", array()),
        }
        return (
            _totals(panes, ticks, prev_report, size)
            .join(top_referrers, "tick", "left")
            .withColumns(derived_cols)
            .drop("ranked")
        )

    with Job(spark, checkpoint, run) as job:
        lines = parse_lines(job.read(source, "access_log"))
        requests = lines.select(
            "arrival_ts", "status", referrer_or_null().alias("referrer")
        )
        measures = [
            *outcome_counts(col("status")),
            F.max("arrival_ts").alias("last_arrival"),
        ]
        # Whether the total changed at a tick also depends on the second that has just left the window.
        aggregator = WindowAggregator(
            job, requests, size=size + 1, slide=1, keys=["referrer"], measures=measures
        )
        aggregator.publish(build_report, output, tail=run_on - 1)
    return job
