"""Traffic volume, data quality and gap detection for a stored access log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    count_if,
    explode,
    lag,
    lit,
    min_by,
    sequence,
    sqrt,
    struct,
    timestamp_micros,
    try_divide,
    unix_micros,
)

from streamlens.functions.access_log import (
    as_byte_total,
    ascii_lower,
    is_failure,
    outcome_counts,
    referrer_host,
    split_request,
    summable_bytes,
    url_path,
)
from streamlens.functions.rows import unpivot_values
from streamlens.functions.ticks import (
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    bucket_start,
    floor_to,
)
from streamlens.operators.parsing import (
    is_late,
    referrer_or_null,
    parse_lines,
    with_event_time,
)
from streamlens.operators.windows import (
    WINDOW_SECONDS,
    arrival_ticks,
    explode_ticks,
    pane_counts,
    sum_aggregates,
)
from streamlens.sources.scratch import materialize

NO_TENANT = "(none)"


def with_hour(df: DataFrame) -> DataFrame:
    """Add ``hour_start``, the UTC arrival hour in epoch seconds."""
    return df.withColumn("hour_start", bucket_start("arrival_ts", HOUR))


def explode_scopes(per_site: DataFrame, sites: DataFrame) -> DataFrame:
    """Explode each row into site, tenant and overall rollup levels, identified by ``scope`` and ``name``."""
    scopes = {
        "site": col("site"),
        "tenant": coalesce("tenant", lit(NO_TENANT)),
        "all": lit("all"),
    }
    return per_site.join(sites, "site", "left").select(
        "*", unpivot_values("scope", "name", scopes)
    )


def quality_report(log: DataFrame) -> DataFrame:
    """Count duplicate, malformed, invalid, late and future-dated lines per site and arrival hour."""
    quality_flags = {
        "malformed": ~col("matched"),
        "odd_request": col("matched") & (F.size(split_request(col("request"))) != 3),
        "bad_time": col("matched") & col("event_ts").isNull(),
        "late": is_late(),
        "ahead": col("arrival_ts") < col("event_ts"),
    }
    flagged = with_hour(with_event_time(parse_lines(log))).withColumns(quality_flags)
    deduplicated = flagged.groupBy("seq", "site", "hour_start", *quality_flags).agg(
        F.count("*").alias("rows")
    )
    return deduplicated.groupBy("site", "hour_start").agg(
        F.sum("rows").alias("received"),
        F.sum(col("rows") - 1).alias("copies"),
        *[count_if(flag).alias(flag) for flag in quality_flags],
    )


def path_report(lines: DataFrame) -> DataFrame:
    """Count requests, outcomes and distinct visitors per site and path."""
    status = col("status")
    per_visitor = lines.groupBy("site", url_path(col("url")).alias("path"), "ip").agg(
        F.count("*").alias("requests"),
        *outcome_counts(status),
        count_if(status == 404).alias("not_found"),
    )
    paths = per_visitor.groupBy("site", "path").agg(
        *sum_aggregates(["requests", "success", "failure", "not_found"]),
        F.count("*").alias("visitors"),
    )
    return paths.withColumn("ratio", try_divide("failure", "success"))


def broken_links(lines: DataFrame) -> DataFrame:
    """Aggregate 404s by site, path and referrer. ``internal`` flags same-site links, which the site can fix itself."""
    not_found = (
        lines.filter(col("status") == 404)
        .withColumn("referrer", referrer_or_null())
        .dropna(subset="referrer")
    )
    links = not_found.groupBy(
        "site", url_path(col("url")).alias("path"), "referrer"
    ).agg(
        F.count("*").alias("requests"),
        count_distinct("ip").alias("visitors"),
        F.max("arrival_ts").alias("last_ts"),
    )
    return links.withColumn(
        "internal", referrer_host(col("referrer")) == ascii_lower(col("site"))
    )


def hourly_rollup(lines: DataFrame, sites: DataFrame) -> DataFrame:
    """Compute hourly totals and exact distinct visitors per site, per tenant and overall, after deduplication."""
    measures = ["requests", "failure", "total_bytes"]
    deduplicated = (
        with_hour(lines)
        .select("seq", "site", "hour_start", "ip", "status", "bytes")
        .distinct()
    )
    per_visitor = deduplicated.groupBy("site", "hour_start", "ip").agg(
        F.count("*").alias("requests"),
        count_if(is_failure(col("status"))).alias("failure"),
        F.sum(summable_bytes()).alias("total_bytes"),
    )
    scoped = (
        explode_scopes(per_visitor, sites)
        .groupBy("scope", "name", "hour_start", "ip")
        .agg(*sum_aggregates(measures))
    )
    totals = scoped.groupBy("scope", "name", "hour_start").agg(
        *sum_aggregates(measures), F.count("*").alias("visitors")
    )
    return totals.withColumn("total_bytes", as_byte_total(col("total_bytes")))


def find_peak_windows(
    lines: DataFrame, key: str = "ip", size: int = WINDOW_SECONDS
) -> DataFrame:
    """Return each key's total ``requests``, its ``peak`` window count and the earliest tick with that count.

    A count can only increase when a pane enters the window, so only those ticks are evaluated. Panes are
    partitioned by key and hour; each partition also gets the earlier panes whose windows overlap that hour.
    """
    pane = col("pane")
    overlapping_hours = explode(
        sequence(floor_to(pane, HOUR), pane + (size - 1), lit(HOUR))
    )
    trailing_window = (
        Window.partitionBy(key, "hour").orderBy(pane).rangeBetween(1 - size, 0)
    )
    panes = pane_counts(lines, [key], 1).withColumn("hour", overlapping_hours)
    totals = panes.withColumn("total", F.sum("n").over(trailing_window)).filter(
        pane >= col("hour")
    )
    return totals.groupBy(key).agg(
        F.sum("n").alias("requests"),
        F.max("total").alias("peak"),
        min_by("pane", struct(-col("total"), "pane")).alias("peak_tick"),
    )


def find_silent_periods(
    log: DataFrame, sites: DataFrame, threshold_seconds: int = 30
) -> DataFrame:
    """Find each site's traffic gaps longer than ``threshold_seconds``, including registered sites with no lines."""
    arrival = unix_micros("arrival_ts")
    # A qualifying gap cannot fit inside one bucket, so only each bucket's first and last arrival matter.
    buckets = log.groupBy(
        "site", bucket_start("arrival_ts", threshold_seconds).alias("bucket")
    )
    bucket_bounds = buckets.agg(
        F.min(arrival).alias("first"), F.max(arrival).alias("last")
    )
    activity = materialize(bucket_bounds.drop("bucket"), "heard")
    log_bounds = [
        lit(bound).cast("bigint")
        for bound in activity.agg(F.min("first"), F.max("last")).first()
    ]
    all_sites = activity.select("site").union(sites.select("site")).distinct()
    sentinels = all_sites.withColumn("first", explode(array(*log_bounds))).withColumn(
        "last", col("first")
    )
    intervals = activity.unionByName(sentinels)
    gaps = intervals.withColumn(
        "since", lag("last").over(Window.partitionBy("site").orderBy("first", "last"))
    )
    gap_micros = col("first") - col("since")
    return gaps.filter(gap_micros > threshold_seconds * MICROS_PER_SECOND).select(
        "site",
        timestamp_micros("since").alias("silent_from"),
        timestamp_micros("first").alias("silent_to"),
        (gap_micros / MICROS_PER_SECOND).alias("seconds"),
    )


def dense_counts(log: DataFrame, ticks: range) -> DataFrame:
    """Return each site's row count ``n`` for the interval before every ``tick``, filling empty intervals with 0."""
    counts = materialize(
        pane_counts(log, ["site"], ticks.step).withColumnRenamed("pane", "tick"),
        "site-counts",
    )
    return (
        explode_ticks(counts.select("site").distinct(), ticks)
        .join(counts, ["site", "tick"], "left")
        .fillna(0)
    )


def detect_anomalies(
    log: DataFrame, lookback_minutes: int = 30, z_threshold: int = 3
) -> DataFrame:
    """Find minutes whose count has an absolute z-score above ``z_threshold`` against the prior ``lookback_minutes``."""
    lookback_window = (
        Window.partitionBy("site").orderBy("tick").rowsBetween(-lookback_minutes, -1)
    )
    count = col("n").cast("decimal(15, 0)")
    rolling_stats = dense_counts(log, arrival_ticks(log, MINUTE)).withColumns(
        {
            "minutes": F.count("*").over(lookback_window),
            "total": F.sum("n").over(lookback_window).cast("decimal(18, 0)"),
            "squares": F.sum(count * count).over(lookback_window),
        }
    )
    # Both are scaled to integers so that rounding never flags a z-score exactly at the threshold.
    deviation = (count * lookback_minutes - col("total")).cast("decimal(18, 0)")
    variance = col("squares") * lookback_minutes - col("total") * col("total")
    is_anomaly = (
        (col("minutes") == lookback_minutes)
        & (variance > 0)
        & (deviation * deviation > variance * z_threshold**2)
    )
    return rolling_stats.filter(is_anomaly).select(
        "site",
        (col("tick") - MINUTE).alias("minute_start"),
        "n",
        (col("total").cast("double") / lookback_minutes).alias("baseline"),
        (deviation.cast("double") / sqrt(variance)).alias("z"),
    )
