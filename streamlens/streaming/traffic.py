"""Streaming traffic metrics: distinct visitors and event-time counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lit, pmod

from streamlens.functions.access_log import (
    as_byte_total,
    is_failure,
    status_class,
    summable_bytes,
)
from streamlens.functions.ticks import HOUR, MINUTE, bucket_start
from streamlens.operators.parsing import (
    ALLOWED_DELAY,
    is_late,
    parse_lines,
    filter_timestamped_lines,
    well_formed_lines,
    with_event_time,
)
from streamlens.operators.sketches import distinct_estimate, distinct_sketch
from streamlens.operators.windows import (
    WINDOW_SECONDS,
    explode_panes_to_windows,
    sum_aggregates,
    window_sums,
)
from streamlens.sources.keyed import KeyedTable
from streamlens.sources.streams import Source
from streamlens.streaming.job import LIVE, Job, Run
from streamlens.streaming.panes import WindowAggregator
from streamlens.streaming.repeats import with_deduplication

WINDOW_VISITORS_SCHEMA = "tick bigint, requests bigint, visitors bigint"
STATUS_COUNTS_SCHEMA = "tick bigint, status_class string, n bigint"
LATE_LINES_SCHEMA = (
    "seq bigint, site string, arrival_ts timestamp, event_ts timestamp, line string"
)
MINUTE_TRAFFIC_SCHEMA = (
    "site string, minute_start bigint, requests bigint, failure bigint, late bigint, total_bytes decimal(38, 0),"
    " last_arrival timestamp"
)
_SITE_MINUTE_KEY = ("minute_start", "site")
_HOUR_SHARDS = 1024


def run_window_visitors(
    spark: SparkSession,
    source: Source | str,
    output: str,
    checkpoint: str,
    run: Run = LIVE,
    *,
    size: int = WINDOW_SECONDS,
    slide: int = 10,
) -> Job:
    """Estimate the number of distinct IP addresses per window by merging one small sketch per pane."""

    def aggregate_windows(panes: DataFrame, ticks: range) -> DataFrame:
        windows = explode_panes_to_windows(panes, size, slide, ticks).groupBy("tick")
        return windows.agg(
            F.sum("n").alias("requests"), distinct_estimate("sketch").alias("visitors")
        )

    with Job(spark, checkpoint, run, interval=10) as job:
        lines = well_formed_lines(job.read(source, "access_log")).select(
            "arrival_ts", "ip"
        )
        aggregator = WindowAggregator(
            job,
            lines,
            size=size,
            slide=slide,
            measures=[distinct_sketch("ip").alias("sketch")],
        )
        aggregator.publish(aggregate_windows, output, tail=size - slide)
    return job


def run_event_time_status_counts(
    spark: SparkSession,
    source: Source | str,
    output: str,
    checkpoint: str,
    run: Run = LIVE,
    *,
    size: int = WINDOW_SECONDS,
    slide: int = 1,
    allowed_delay: int = ALLOWED_DELAY,
) -> Job:
    """Write event-time counts per status class to ``output/counts`` and route late lines to ``output/late``.

    Lateness depends only on a line's own event and arrival times, not on the other lines in its batch. A line
    without a valid event time falls back to its arrival time.
    """
    with Job(spark, checkpoint, run) as job:
        log_df = job.read(source, "access_log")
        lines = with_event_time(parse_lines(log_df)).withColumn(
            "event_ts", coalesce("event_ts", "arrival_ts")
        )
        is_late_line = is_late(allowed_delay)
        late_df = lines.filter(is_late_line).select(
            "seq", "site", "arrival_ts", "event_ts", "line"
        )
        job.to_files(late_df, f"{output}/late", "late")

        def aggregate_windows(panes: DataFrame, ticks: range) -> DataFrame:
            return window_sums(panes, ["status_class"], ["n"], size, slide, ticks)

        on_time_df = lines.filter(~is_late_line).withColumn(
            "status_class", status_class(col("status"))
        )
        status_df = on_time_df.select("arrival_ts", "event_ts", "status_class")
        aggregator = WindowAggregator(
            job,
            status_df,
            size=size,
            slide=slide,
            keys=["status_class"],
            ts="event_ts",
            delay=allowed_delay,
        )
        aggregator.publish(aggregate_windows, f"{output}/counts", tail=size - slide)
    return job


def _open_minute_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the per-minute traffic table, partitioned by event hour.

    Hours are taken modulo a fixed shard count, so bad timestamps can't create an unbounded number of partitions.
    """
    shard = pmod(floor(col("minute_start") / HOUR), lit(_HOUR_SHARDS))
    return KeyedTable(spark, path, MINUTE_TRAFFIC_SCHEMA, _SITE_MINUTE_KEY, shard)


def _aggregate_minutes(rows: DataFrame) -> DataFrame:
    totals = sum_aggregates(["requests", "failure", "late", "total_bytes"])
    return rows.groupBy(*_SITE_MINUTE_KEY).agg(
        *totals, F.max("last_arrival").alias("last_arrival")
    )


def run_minute_traffic(
    spark: SparkSession,
    source: Source | str,
    output: str,
    checkpoint: str,
    run: Run = LIVE,
    *,
    allowed_delay: int = ALLOWED_DELAY,
) -> Job:
    """Maintain traffic totals per site and event-time minute, updating them no matter how late lines arrive."""
    table = _open_minute_table(spark, output)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        line_metrics = batch_df.withColumns(
            {"requests": lit(1), "last_arrival": col("arrival_ts")}
        )
        table.merge(line_metrics, _aggregate_minutes, batch_id)

    with Job(spark, checkpoint, run, interval=10) as job:
        lines = filter_timestamped_lines(job.read(source, "access_log")).select(
            "seq",
            "arrival_ts",
            "site",
            bucket_start("event_ts", MINUTE).alias("minute_start"),
            is_failure(col("status")).cast("int").alias("failure"),
            is_late(allowed_delay).cast("int").alias("late"),
            summable_bytes().alias("total_bytes"),
        )
        job.for_each_batch(lines, with_deduplication(job, "seq", process_batch))
    return job


def read_minute_traffic(spark: SparkSession, path: str) -> DataFrame:
    """Read the table maintained by :func:`run_minute_traffic`."""
    return (
        _open_minute_table(spark, path)
        .read()
        .withColumn("total_bytes", as_byte_total(col("total_bytes")))
    )
