"""Sliding window aggregations that avoid replicating each row into every window.

The window for a tick covers ``[tick - size, tick)``. Rows are pre-aggregated into *panes*, each one
slide wide and keyed by the first tick whose window includes it. A key's window total changes only when
one of its panes enters or leaves the window, so totals are run-length encoded as *spans*: tick ranges,
``first_tick`` to ``last_tick`` inclusive, with constant totals. A key that occurs once produces two
spans instead of 300 rows.

Sets of ticks are passed as Python ranges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    lead,
    least,
    lit,
    sequence,
    unix_micros,
    when,
)

from streamlens.functions.rows import codegen_parameter
from streamlens.functions.ticks import MICROS_PER_SECOND, floor_to, next_tick

# Default window size for all reports: five minutes.
WINDOW_SECONDS = 300
# Up to this many ticks per pane, exploding the pane to each tick is cheaper than building spans.
MAX_DIRECT_TICKS = 10


def pane_counts(
    df: DataFrame, keys: Sequence[str], slide: int, ts: str = "arrival_ts"
) -> DataFrame:
    """Count rows per key and ``pane`` into column ``n``, skipping rows with a null timestamp."""
    timestamped_df = df.filter(col(ts).isNotNull())
    return timestamped_df.groupBy(*keys, next_tick(ts, slide).alias("pane")).agg(
        count("*").alias("n")
    )


def arrival_ticks(df: DataFrame, step: int) -> range:
    """Return the range from the first tick after the earliest arrival to the first tick after the latest."""
    first_tick, last_tick = df.agg(
        next_tick(F.min("arrival_ts"), step), next_tick(F.max("arrival_ts"), step)
    ).first()
    return (
        range(0, 0, step)
        if first_tick is None
        else range(first_tick, last_tick + step, step)
    )


def arrived_in_last(df: DataFrame, seconds: int) -> Column:
    """Return a predicate that checks if ``arrival_ts`` is at most ``seconds`` before the latest arrival in ``df``."""
    max_arrival_micros = df.agg(unix_micros(F.max("arrival_ts"))).first()[0]
    return (
        unix_micros("arrival_ts")
        >= (max_arrival_micros or 0) - seconds * MICROS_PER_SECOND
    )


def in_tick_range(tick: Column, ticks: range) -> Column:
    """Return a predicate that checks if ``tick`` is within the bounds of ``ticks``."""
    return (tick >= ticks.start) & (tick < ticks.stop)


def tick_table(spark: SparkSession, ticks: range, col_name: str = "tick") -> DataFrame:
    """Return a DataFrame with one row per tick."""
    return spark.range(ticks.start, ticks.stop, ticks.step).toDF(col_name)


def explode_ticks(
    keys_df: DataFrame, ticks: range, col_name: str = "tick", chunk: int = 1000
) -> DataFrame:
    """Repeat each row of ``keys_df`` for every tick, exploding in chunks of ``chunk`` ticks to limit array size."""
    if not ticks:
        return keys_df.withColumn(col_name, lit(None).cast("bigint")).limit(0)
    first_tick = lit(ticks[0]).cast("bigint")
    last_tick = lit(ticks[-1]).cast("bigint")
    chunks_df = keys_df.withColumn(
        col_name, explode(sequence(first_tick, last_tick, lit(chunk * ticks.step)))
    )
    chunk_end = least(col(col_name) + (chunk - 1) * ticks.step, last_tick)
    return chunks_df.withColumn(
        col_name, explode(sequence(col_name, chunk_end, lit(ticks.step)))
    )


def intervals_to_deltas(
    intervals_df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    block_size: int,
) -> DataFrame:
    """Convert measures that apply over ticks ``[start, end)`` into signed deltas at each boundary ``tick``.

    The positive delta is emitted again at the start of each later block the interval reaches, so that
    every block of ``block_size`` seconds can be summed independently.
    """
    start = col("start")
    end = col("end")
    boundary = col("edge")
    boundaries = sequence(
        floor_to(start, block_size),
        floor_to(end, block_size) + block_size,
        lit(block_size),
    )
    sign = when(boundary > end, -1).otherwise(1)
    return intervals_df.withColumn("edge", explode(boundaries)).select(
        *keys,
        least(greatest(boundary, start), end).alias("tick"),
        *[(sign * col(measure)).alias(measure) for measure in measures],
    )


def accumulate_deltas(
    deltas_df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    block_size: int,
    step: int,
) -> DataFrame:
    """Build spans from running sums of :func:`intervals_to_deltas`, keeping those whose first measure is positive."""
    block_start = floor_to(col("tick"), block_size)
    block_window = Window.partitionBy(*keys, "block").orderBy("tick")
    cumulative_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    spans_df = deltas_df.withColumn("block", block_start).select(
        *keys,
        "block",
        col("tick").alias("first_tick"),
        (
            coalesce(lead("tick").over(block_window), col("block") + block_size) - step
        ).alias("last_tick"),
        *[
            F.sum(measure).over(cumulative_window).alias(measure)
            for measure in measures
        ],
    )
    # When several deltas share a tick, only the last has a non-empty span and the complete running sum.
    return spans_df.filter(
        (col("first_tick") <= col("last_tick")) & (col(measures[0]) > 0)
    )


def window_spans(
    panes_df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    size: int,
    slide: int,
) -> DataFrame:
    """Return window totals as spans, each within one ``block`` of ``size`` seconds.

    The first measure must be positive in every pane, as it identifies non-empty windows. Even for a
    hot key, a task processes at most three deltas per pane, for two windows' worth of panes.
    """
    _validate_window(size, slide)
    intervals_df = panes_df.withColumns(
        {"start": col("pane"), "end": col("pane") + size}
    )
    return accumulate_deltas(
        intervals_to_deltas(intervals_df, keys, measures, size),
        keys,
        measures,
        size,
        slide,
    )


def clip_spans(spans_df: DataFrame, ticks: range | None) -> DataFrame:
    """Clip spans to the bounds of ``ticks``, or return them unchanged if ``ticks`` is ``None``."""
    if ticks is None:
        return spans_df
    if not ticks:
        return spans_df.limit(0)
    first_tick = col("first_tick")
    last_tick = col("last_tick")
    min_tick = codegen_parameter(ticks[0], first_tick)
    max_tick = codegen_parameter(ticks[-1], first_tick)
    overlapping_df = spans_df.filter((last_tick >= min_tick) & (first_tick <= max_tick))
    return overlapping_df.withColumns(
        {
            "first_tick": greatest(first_tick, min_tick),
            "last_tick": least(last_tick, max_tick),
        }
    )


def explode_spans(spans_df: DataFrame, step: int) -> DataFrame:
    """Explode each span into one row per ``tick``."""
    ticks = explode(sequence("first_tick", "last_tick", lit(step)))
    return spans_df.withColumn("tick", ticks).drop("block", "first_tick", "last_tick")


def sum_active_intervals(
    intervals_df: DataFrame, measure: str, ticks: range, ticks_per_block: int = 360
) -> DataFrame:
    """For each tick, sum a positive ``measure`` over the intervals ``[start, end)`` that contain the tick."""
    block_size = ticks_per_block * ticks.step
    deltas_df = (
        intervals_to_deltas(intervals_df, [], [measure], block_size)
        .groupBy("tick")
        .agg(*sum_aggregates([measure]))
    )
    return explode_spans(
        clip_spans(
            accumulate_deltas(deltas_df, [], [measure], block_size, ticks.step), ticks
        ),
        ticks.step,
    )


def ticks_per_pane(size: int, slide: int, ticks: range | None) -> int:
    """Return the maximum number of requested ticks that one pane can contribute to."""
    _validate_window(size, slide)
    return size // slide if ticks is None else min(size // slide, len(ticks))


def window_sums(
    panes_df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    size: int,
    slide: int,
    ticks: range | None = None,
) -> DataFrame:
    """Sum measures per ``tick`` and key for every non-empty window, optionally restricted to ``ticks``."""
    if ticks_per_pane(size, slide, ticks) > MAX_DIRECT_TICKS:
        spans_df = clip_spans(
            window_spans(panes_df, keys, measures, size, slide), ticks
        )
        return explode_spans(spans_df, slide).select("tick", *keys, *measures)
    return (
        explode_panes_to_windows(panes_df, size, slide, ticks)
        .groupBy("tick", *keys)
        .agg(*sum_aggregates(measures))
    )


def explode_panes_to_windows(
    panes_df: DataFrame, size: int, slide: int, ticks: range | None = None
) -> DataFrame:
    """Replicate each pane for every ``tick`` whose window includes it, optionally restricted to ``ticks``."""
    spans_df = panes_df.withColumns(
        {"first_tick": col("pane"), "last_tick": col("pane") + (size - slide)}
    )
    return explode_spans(clip_spans(spans_df, ticks), slide)


def sliding_count(
    df: DataFrame,
    keys: Sequence[str],
    size: int = WINDOW_SECONDS,
    slide: int = 1,
    ts: str = "arrival_ts",
) -> DataFrame:
    """Count rows per key in every non-empty window, returning ``tick``, the key columns and ``n``."""
    return window_sums(pane_counts(df, keys, slide, ts), keys, ["n"], size, slide)


def merge_adjacent_spans(
    spans_df: DataFrame, keys: Sequence[str], step: int, *aggregates: Column
) -> DataFrame:
    """Merge each key's adjacent spans into maximal contiguous ranges. A key's spans must not overlap."""
    key_window = Window.partitionBy(*keys).orderBy("first_tick")
    cumulative_duration = F.sum(col("last_tick") - col("first_tick") + step).over(
        key_window
    )
    # Gaps and islands: last_tick minus the cumulative duration is constant across contiguous spans.
    islands = spans_df.withColumn(
        "run", col("last_tick") - cumulative_duration
    ).groupBy(*keys, "run")
    bounds = [
        F.min("first_tick").alias("first_tick"),
        F.max("last_tick").alias("last_tick"),
    ]
    return islands.agg(*bounds, *aggregates).drop("run")


def sum_aggregates(measures: Sequence[str]) -> list[Column]:
    """Return a sum expression for each measure, aliased to its name, with null sums coalesced to 0."""
    return [coalesce(F.sum(measure), lit(0)).alias(measure) for measure in measures]


def _validate_window(size: int, slide: int) -> None:
    if not 0 < slide <= size or size % slide:
        raise ValueError(
            f"the window size must be a positive multiple of the slide, not {size} and {slide}"
        )
