"""Batch health monitoring of logs: error-ratio checks, alarm throttling and stall detection.

Logs are first aggregated into success and failure counts per pane (one second by default). The cost of
later stages scales with the log's time range rather than its line count.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    col,
    collect_list,
    concat,
    count,
    explode,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    min_by,
    sequence,
    size,
    sort_array,
    stack,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
)

from streamlens.functions.access_log import outcome_counts
from streamlens.functions.ticks import HOUR, MINUTE, next_tick
from streamlens.operators.parsing import parse_lines
from streamlens.operators.windows import (
    WINDOW_SECONDS,
    arrival_ticks,
    explode_ticks,
    clip_spans,
    merge_adjacent_spans,
    explode_spans,
    sum_aggregates,
    tick_table,
    window_spans,
    window_sums,
)
from streamlens.sources.scratch import materialize

COUNT_COLUMNS = ("lines", "success", "failure")


@dataclass(frozen=True)
class AlarmRule:
    """Thresholds for detecting unhealthy traffic. Durations are in seconds.

    A window is evaluated only if it contains more than ``min_events`` successes and failures. It is a breach
    if failures exceed ``ratio_percent`` per cent of the *successes*. A breach raises an alarm if more than
    ``cooldown`` has elapsed since the last one; recovery does not reset the cooldown. Data is considered
    stalled once the sum of successes and failures has not changed for more than ``stall_after``.
    """

    window: int = WINDOW_SECONDS
    min_events: int = 100
    ratio_percent: int = 50
    cooldown: int = 1800
    stall_after: int = 30

    def has_enough(self, success, failure):
        """Return whether the combined counts (columns or arrays) exceed ``min_events``."""
        return success + failure > self.min_events

    def is_breach(self, success, failure, ratio_percent=None):
        """Return whether the counts (columns or arrays) breach the rule, optionally overriding ``ratio_percent``."""
        threshold = self.ratio_percent if ratio_percent is None else ratio_percent
        return self.has_enough(success, failure) & (100 * failure > threshold * success)


DEFAULT_RULE = AlarmRule()


def status_panes(log: DataFrame, by: Sequence[str] = (), slide: int = 1) -> DataFrame:
    """Count ``lines``, ``success`` and ``failure`` per pane. Malformed lines count only towards ``lines``."""
    panes = parse_lines(log).groupBy(*by, next_tick("arrival_ts", slide).alias("pane"))
    return panes.agg(count("*").alias("lines"), *outcome_counts(col("status")))


def with_verdict(totals: DataFrame, rule: AlarmRule = DEFAULT_RULE) -> DataFrame:
    """Add ``ratio`` (null if there are no successes) and ``verdict``: ``insufficient``, ``breach`` or ``ok``."""
    success = col("success")
    failure = col("failure")
    verdict = (
        when(rule.is_breach(success, failure), "breach")
        .when(rule.has_enough(success, failure), "ok")
        .otherwise("insufficient")
    )
    return totals.withColumns(
        {"ratio": try_divide(failure, success), "verdict": verdict}
    )


def with_action(
    totals: DataFrame, is_alarm: Column, rule: AlarmRule = DEFAULT_RULE
) -> DataFrame:
    """Add ``ratio`` and ``action``, which is the verdict with breaches labelled ``alarm`` or ``suppressed``."""
    verdict = col("verdict")
    action = (
        when(is_alarm, "alarm")
        .when(verdict == "breach", "suppressed")
        .otherwise(verdict)
    )
    return with_verdict(totals, rule).withColumn("action", action).drop("verdict")


def breach_runs(
    panes: DataFrame, ticks: range, rule: AlarmRule = DEFAULT_RULE
) -> DataFrame:
    """Merge consecutive breach ticks into runs, each with its peak failure count and the first tick at that peak."""
    spans = clip_spans(window_spans(panes, [], COUNT_COLUMNS, rule.window, 1), ticks)
    breaches = spans.filter(rule.is_breach(col("success"), col("failure")))
    peak_tick = min_by("first_tick", struct(-col("failure"), "first_tick"))
    return merge_adjacent_spans(
        breaches,
        [],
        1,
        peak_tick.alias("peak_tick"),
        F.max("failure").alias("peak_failure"),
    )


def throttled_alarms(cooldown: Column) -> Column:
    """Aggregate breach runs into an array of alarms, each a ``(tick, first_tick of the run)`` struct.

    Each alarm depends on the previous one, so the runs are collected and folded in order. There is at most
    one run per two seconds of log, regardless of traffic volume.
    """

    def add_run(alarms: Column, run: Column) -> Column:
        next_alarm_tick = greatest(
            run["first_tick"], try_element_at(alarms, lit(-1))["tick"] + cooldown + 1
        )
        new_alarms = transform(
            sequence(next_alarm_tick, run["last_tick"], cooldown + 1),
            lambda tick: struct(
                tick.alias("tick"), run["first_tick"].alias("first_tick")
            ),
        )
        return when(
            next_alarm_tick <= run["last_tick"], concat(alarms, new_alarms)
        ).otherwise(alarms)

    runs = sort_array(collect_list(struct("first_tick", "last_tick")))
    return aggregate(
        runs, array().cast("array<struct<tick: bigint, first_tick: bigint>>"), add_run
    )


def alarms_from_runs(runs: DataFrame, cooldown: int) -> DataFrame:
    """Return one row per alarm raised by the breach runs, with its ``tick`` and its run's ``first_tick``."""
    return runs.agg(throttled_alarms(lit(cooldown)).alias("alarms")).select(
        inline("alarms")
    )


def alarm_ticks(log: DataFrame, rule: AlarmRule = DEFAULT_RULE) -> DataFrame:
    """Return the ticks at which an alarm fires, evaluating the rule across the whole log."""
    return alarms_from_runs(
        breach_runs(status_panes(log), arrival_ticks(log, 1), rule), rule.cooldown
    ).select("tick")


def incidents(log: DataFrame, rule: AlarmRule = DEFAULT_RULE) -> DataFrame:
    """Return one row per breach run, with its failure peak and the number of ``alarms`` it raised."""
    runs = breach_runs(status_panes(log), arrival_ticks(log, 1), rule)
    alarm_counts = (
        alarms_from_runs(runs, rule.cooldown)
        .groupBy("first_tick")
        .agg(count("*").alias("alarms"))
    )
    return runs.join(alarm_counts, "first_tick", "left").fillna(0, ["alarms"])


def detect_stalls(
    panes: DataFrame, by: Sequence[str], ticks: range, rule: AlarmRule = DEFAULT_RULE
) -> DataFrame:
    """Return the tick spans where the window ``total`` has been unchanged for more than ``rule.stall_after``.

    The total starts at 0 one second before a key's first tick. Perfectly constant traffic is also flagged as a stall.
    """
    pane = col("pane")
    n_events = col("success") + col("failure")
    deltas = panes.select(
        *by,
        stack(lit(2), pane, n_events, pane + rule.window, -n_events).alias(
            "tick", "change"
        ),
    )
    tick_window = Window.partitionBy(*by).orderBy("tick")
    tick = col("tick")
    unchanged_since = when(col("change") != 0, tick).when(
        lag(tick).over(tick_window).isNull(), tick - 1
    )
    changes = (
        deltas.groupBy(*by, "tick")
        .agg(*sum_aggregates(["change"]))
        .withColumn("since", unchanged_since)
    )
    stall_spans = changes.dropna(subset="since").select(
        *by,
        (col("since") + rule.stall_after + 1).alias("first_tick"),
        (least(lead(tick).over(tick_window), lit(ticks.stop)) - 1).alias("last_tick"),
        F.sum("change").over(tick_window).alias("total"),
    )
    return stall_spans.filter(col("first_tick") <= col("last_tick"))


def timeline(log: DataFrame, rule: AlarmRule = DEFAULT_RULE) -> DataFrame:
    """Return the error monitor's output for each second of a stored log: totals, ratio, ``action`` and ``stalled``."""
    panes = materialize(status_panes(log), "seconds")
    ticks = arrival_ticks(log, 1)
    totals = window_sums(panes, [], COUNT_COLUMNS, rule.window, 1, ticks)
    alarms = alarms_from_runs(breach_runs(panes, ticks, rule), rule.cooldown).select(
        "tick", lit(1).alias("raised")
    )
    stalls = explode_spans(detect_stalls(panes, [], ticks, rule), 1).select(
        "tick", lit(1).alias("stalled")
    )
    combined = tick_table(log.sparkSession, ticks)
    for df in (totals, alarms, stalls):
        combined = combined.unionByName(df, allowMissingColumns=True)
    merged = combined.groupBy("tick").agg(
        *sum_aggregates(["success", "failure", "raised", "stalled"])
    )
    return with_action(merged, col("raised") > 0, rule).select(
        "tick",
        "success",
        "failure",
        "ratio",
        "action",
        (col("stalled") > 0).alias("stalled"),
    )


def tenant_verdicts(
    log: DataFrame, sites: DataFrame, slide: int = 60, rule: AlarmRule = DEFAULT_RULE
) -> DataFrame:
    """Return a verdict per tenant and tick, aggregated across the tenant's sites, including ticks with no traffic."""
    ticks = arrival_ticks(log, slide)
    tenant_sites = sites.filter(col("tenant").isNotNull())
    panes = status_panes(log, ["site"], slide).join(tenant_sites, "site")
    totals = window_sums(panes, ["tenant"], COUNT_COLUMNS, rule.window, slide, ticks)
    time_spine = explode_ticks(tenant_sites.select("tenant").distinct(), ticks)
    return with_verdict(
        time_spine.join(totals, ["tenant", "tick"], "left").drop("lines").fillna(0),
        rule,
    )


def detect_budget_burns(
    log: DataFrame,
    budget: float = 0.001,
    burn_rate: float = 14.4,
    long: int = HOUR,
    short: int = WINDOW_SECONDS,
) -> DataFrame:
    """Return the periods, at minute granularity, in which a site burned its error ``budget`` above ``burn_rate``.

    The threshold must be exceeded over both the ``long`` and the ``short`` window: the long window shows
    that the burn is significant, and the short one that it is ongoing. The defaults correspond to
    a 99.9% SLO and a burn rate that consumes 2% of the monthly budget in an hour.
    """
    panes = materialize(status_panes(log, ["site"], MINUTE), "site-minutes")
    ticks = arrival_ticks(log, MINUTE)
    observed_rate = try_divide("failure", col("success") + col("failure")) / budget

    def find_breaches(window: int) -> DataFrame:
        return window_sums(
            panes, ["site"], COUNT_COLUMNS, window, MINUTE, ticks
        ).filter(observed_rate > burn_rate)

    breaches = find_breaches(long).join(
        find_breaches(short), ["site", "tick"], "left_semi"
    )
    spans = breaches.withColumns({"first_tick": col("tick"), "last_tick": col("tick")})
    return merge_adjacent_spans(
        spans, ["site"], MINUTE, F.max(observed_rate).alias("peak_burn")
    )


def sweep_thresholds(
    log: DataFrame,
    ratio_percents: Sequence[int],
    cooldowns: Sequence[int],
    rule: AlarmRule = DEFAULT_RULE,
) -> DataFrame:
    """Backtest each combination of ratio threshold and cooldown, counting breach ticks and alarms per site."""
    panes = status_panes(log, ["site"])
    exploded_ratios = explode(lit(list(ratio_percents)))
    exploded_cooldowns = explode(lit(list(cooldowns)))
    spans = clip_spans(
        window_spans(panes, ["site"], COUNT_COLUMNS, rule.window, 1),
        arrival_ticks(log, 1),
    )
    evaluated = spans.withColumn("ratio_percent", exploded_ratios).withColumn(
        "breach", rule.is_breach(col("success"), col("failure"), col("ratio_percent"))
    )
    # Keep healthy runs as zero-length spans so that sites with no breaches still appear in the output.
    runs = merge_adjacent_spans(
        evaluated, ["site", "ratio_percent", "breach"], 1
    ).withColumn(
        "last_tick",
        when(col("breach"), col("last_tick")).otherwise(col("first_tick") - 1),
    )
    group_keys = ["site", "ratio_percent", "cooldown"]
    results = (
        runs.withColumn("cooldown", exploded_cooldowns)
        .groupBy(*group_keys)
        .agg(
            F.sum(col("last_tick") - col("first_tick") + 1).alias("breach_ticks"),
            throttled_alarms(col("cooldown")).alias("raised"),
        )
    )
    return results.select(
        *group_keys,
        "breach_ticks",
        size("raised").cast("bigint").alias("alarms"),
        array_max("raised.tick").alias("last_alarm"),
    )
