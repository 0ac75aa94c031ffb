"""As-of joins and time-range counts that avoid a Cartesian product per key.

Both sort a key's rows within range slices of bounded size and then sort one summary row per slice, so a
hot key is distributed across as many tasks as it has slices.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    count,
    desc,
    explode,
    last,
    lit,
    sequence,
    struct,
    unix_micros,
    unix_seconds,
    when,
    xxhash64,
)

from streamlens.functions.access_log import is_failure, is_success
from streamlens.functions.ticks import (
    MICROS_PER_SECOND,
    bucket_start,
    floor_to,
    micros_between,
)
from streamlens.operators.skew import broadcast_or_salted_join, with_range_slice
from streamlens.operators.windows import WINDOW_SECONDS
from streamlens.sources.scratch import materialize

RETRY_JOIN_KEYS = ("site", "ip", "url")


def request_attempts(lines: DataFrame) -> DataFrame:
    """Filter well-formed lines to successful and failed requests, and add a ``failed`` flag."""
    status = col("status")
    attempts = lines.filter(is_success(status) | is_failure(status))
    return attempts.select(
        "seq", "arrival_ts", *RETRY_JOIN_KEYS, is_failure(status).alias("failed")
    )


def prefilter_near_anchors(
    df: DataFrame, anchors: DataFrame, keys: Sequence[str], before: int, after: int
) -> DataFrame:
    """Keep rows arriving within ``[-before, after]`` seconds of a same-key anchor, allowing some false positives."""
    width = max(before, after, 1)
    arrival_seconds = unix_seconds("arrival_ts")
    buckets = explode(
        sequence(
            floor_to(arrival_seconds - before, width),
            arrival_seconds + after,
            lit(width),
        )
    )
    # Join on the hash alone; a collision only adds a false positive.
    join_key = xxhash64(*keys, "period").alias("spot")
    anchor_keys = (
        anchors.withColumn("period", buckets)
        .select(join_key, lit(True).alias("wanted"))
        .distinct()
    )
    keyed = df.withColumn("period", bucket_start("arrival_ts", width)).select(
        *df.columns, join_key
    )
    return (
        broadcast_or_salted_join(
            keyed, materialize(anchor_keys, "anchors"), by="spot", spread="seq"
        )
        .filter("wanted")
        .select(df.columns)
    )


def match_retries(
    failures: DataFrame, successes: DataFrame, within: int = WINDOW_SECONDS
) -> DataFrame:
    """Left-join each distinct failure to the next success for its site, IP and URL, up to ``within`` seconds later."""
    slice_keys = [*RETRY_JOIN_KEYS, "slice"]
    attempts = failures.unionByName(
        prefilter_near_anchors(successes, failures, RETRY_JOIN_KEYS, 0, within)
    ).distinct()
    sliced = with_range_slice(attempts, *RETRY_JOIN_KEYS, "arrival_ts", "seq")
    success = when(~col("failed"), struct("arrival_ts", "seq"))

    later_in_slice = Window.partitionBy(*slice_keys).orderBy(
        desc("arrival_ts"), desc("seq")
    )
    next_in_slice = sliced.withColumn(
        "near", last(success, ignorenulls=True).over(later_in_slice)
    )
    later_slices = (
        Window.partitionBy(*RETRY_JOIN_KEYS)
        .orderBy(desc("slice"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    next_after_slice = (
        sliced.groupBy(*slice_keys)
        .agg(F.min(success).alias("earliest"))
        .select(
            *slice_keys,
            last("earliest", ignorenulls=True).over(later_slices).alias("far"),
        )
    )
    matched = (
        next_in_slice.filter("failed")
        .join(next_after_slice, slice_keys)
        .withColumn("retry", coalesce("near", "far"))
    )
    wait_us = micros_between("arrival_ts", "retry.arrival_ts")
    is_retry = wait_us <= within * MICROS_PER_SECOND
    retry_cols = [
        when(is_retry, col("retry.seq")).alias("retry_seq"),
        when(is_retry, wait_us).alias("wait_us"),
    ]
    return matched.select("seq", *RETRY_JOIN_KEYS, *retry_cols)


def count_requests_around_mentions(
    mentions: DataFrame, requests: DataFrame, span: int = WINDOW_SECONDS
) -> DataFrame:
    """Count the distinct requests for a ``link`` in the ``span`` seconds before and after each post that mentions it.

    Each mention probes the link's cumulative request count at three timestamps and takes the differences,
    so the cost scales with the sum of mentions and requests rather than their product.
    """
    arrival_us = unix_micros("arrival_ts")
    side = col("side")
    probes = mentions.withColumn("side", explode(lit([-1, 0, 1]))).select(
        "link",
        "post_id",
        side,
        (arrival_us + side.cast("bigint") * (span * MICROS_PER_SECOND)).alias("moment"),
    )
    hits = prefilter_near_anchors(requests, mentions, ["link"], span, span).select(
        "link", "seq", arrival_us.alias("moment")
    )
    events = probes.unionByName(hits.distinct(), allowMissingColumns=True)
    sliced = with_range_slice(events, "link", "moment", "seq", "post_id")

    # Probe rows have a null seq, so they are not counted and sort before requests with the same timestamp.
    slice_window = Window.partitionBy("link", "slice").orderBy(
        "moment", asc_nulls_first("seq")
    )
    running_counts = sliced.withColumn("earlier", count("seq").over(slice_window))
    slices = sliced.groupBy("link", "slice").agg(count("seq").alias("n"))
    offsets = slices.withColumn(
        "offset",
        F.sum("n").over(Window.partitionBy("link").orderBy("slice")) - col("n"),
    )

    def count_at(probe_side: int) -> Column:
        return F.max(when(side == probe_side, col("earlier") + col("offset")))

    return (
        running_counts.filter(side.isNotNull())
        .join(offsets, ["link", "slice"])
        .groupBy("post_id", "link")
        .agg(
            (count_at(0) - count_at(-1)).alias("requests_before"),
            (count_at(1) - count_at(0)).alias("requests_after"),
        )
    )
