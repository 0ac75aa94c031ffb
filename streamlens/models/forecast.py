"""Forecast each site's next few minutes of traffic."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    element_at,
    explode,
    lit,
    log1p,
    min_by,
    size,
    sqrt,
    struct,
)

from streamlens.operators.traffic import dense_counts
from streamlens.operators.windows import WINDOW_SECONDS, arrival_ticks

SMOOTHING_RATES = (0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9)


def forecast_traffic(
    log: DataFrame,
    num_ticks: int = 12,
    step: int = WINDOW_SECONDS,
    lookback: int = 12,
    smoothing_rates: Sequence[float] = SMOOTHING_RATES,
) -> DataFrame:
    """Return each site's ``actual``, ``previous`` and ``forecast`` counts for the last ``num_ticks`` ticks.

    The forecast applies exponential smoothing to the preceding ``lookback`` counts. The smoothing rate is selected
    by walk-forward validation: each tick uses the rate with the lowest loss over all sites and all earlier ticks.
    A Cauchy loss on a square-root scale keeps large sites and traffic spikes from dominating the selection.
    """
    observed_ticks = arrival_ticks(log, step)
    first_output_tick = observed_ticks.stop - num_ticks * step
    # Zero-fill the ticks before the log starts, so every forecast has a full lookback window wherever the log ends.
    ticks = range(
        min(observed_ticks.start, first_output_tick) - lookback * step,
        observed_ticks.stop,
        step,
    )
    site_window = Window.partitionBy("site").orderBy("tick")
    history = dense_counts(log, ticks).select(
        "site",
        "tick",
        col("n").alias("actual"),
        collect_list("n").over(site_window.rowsBetween(-lookback, -1)).alias("recent"),
    )
    rate, recent = col("rate"), col("recent")
    smoothed = aggregate(
        recent,
        recent[0].cast("double"),
        lambda level, count: level + rate * (count - level),
    )
    candidates = history.filter(size(recent) > 0).withColumn(
        "rate", explode(lit(list(smoothing_rates)))
    )
    candidates = candidates.withColumn("forecast", smoothed)

    loss = log1p(F.pow(sqrt("actual") - sqrt("forecast"), 2))
    preceding_window = (
        Window.partitionBy("rate")
        .orderBy("tick")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    losses = candidates.groupBy("tick", "rate").agg(F.sum(loss).alias("loss"))
    running_losses = losses.withColumn("loss", F.sum("loss").over(preceding_window))
    best_rates = running_losses.groupBy("tick").agg(
        min_by("rate", struct(F.round("loss", 6), -rate)).alias("rate")
    )
    return (
        candidates.filter(col("tick") >= first_output_tick)
        .join(best_rates, ["tick", "rate"])
        .select(
            "site",
            "tick",
            "actual",
            element_at(recent, -1).alias("previous"),
            "forecast",
        )
    )
