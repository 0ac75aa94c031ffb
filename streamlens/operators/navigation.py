"""Clickstream analysis of page-to-page navigation within sessions.

Where line order matters, lines are sorted within range *slices* of bounded size,
and only one summary row per slice is sorted per IP. This distributes a high-volume IP across many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    coalesce,
    col,
    count,
    count_if,
    explode,
    flatten,
    inline,
    lag,
    last,
    lit,
    sequence,
    size,
    stack,
    struct,
    transform,
    try_divide,
    when,
)

from streamlens.functions.access_log import url_path
from streamlens.functions.ticks import MICROS_PER_SECOND, bucket_start, micros_between
from streamlens.operators.ranking import TOP_K, top_k
from streamlens.operators.sessions import (
    MAX_CLICKS,
    SESSION_GAP,
    number_sessions,
    session_totals,
)
from streamlens.operators.skew import (
    broadcast_or_salted_join,
    with_range_slice,
    with_group_aggregate,
)
from streamlens.operators.walks import page_rank, reach_probability
from streamlens.operators.windows import sum_aggregates
from streamlens.sources.scratch import materialize

# A prefix whose projected database exceeds this size is mined across the cluster instead of in a single task.
CLICKS_MINED_PER_TASK = 2_000_000


def steps(lines: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Convert each line to a navigation step with ``from_url``, ``to_url``, ``arrival_ts``, ``wait_us`` and count ``n``.

    ``from_url`` is null for a session's first line. Duplicates of a line count as steps from its URL to itself.
    """
    unique_lines = lines.groupBy("ip", "arrival_ts", "seq", "url").agg(
        count("*").alias("copies")
    )
    line = struct("arrival_ts", "url")
    slice_window = Window.partitionBy("ip", "slice").orderBy("arrival_ts", "seq")
    sliced = with_range_slice(unique_lines, "ip", "arrival_ts", "seq").withColumns(
        {
            "before": lag(line).over(slice_window),
            "closing": last(line).over(
                slice_window.rowsBetween(
                    Window.unboundedPreceding, Window.unboundedFollowing
                )
            ),
        }
    )
    prev_slice_end = lag("closing").over(Window.partitionBy("ip").orderBy("slice"))
    slice_starts = sliced.filter(col("before").isNull()).withColumn(
        "before", prev_slice_end
    )
    lagged = sliced.filter(col("before").isNotNull()).unionByName(slice_starts)

    def make_step(from_url: Column, wait_us: Column, n: Column) -> Column:
        return struct(
            from_url.alias("from_url"), wait_us.alias("wait_us"), n.alias("n")
        )

    elapsed_us = micros_between("before.arrival_ts", "arrival_ts")
    incoming = make_step(
        when(elapsed_us <= gap * MICROS_PER_SECOND, col("before.url")),
        elapsed_us,
        lit(1),
    )
    self_loop = make_step(col("url"), lit(0), col("copies") - 1)
    all_steps = lagged.select(
        col("url").alias("to_url"), "arrival_ts", inline(array(incoming, self_loop))
    )
    return all_steps.filter(col("n") > 0)


def step_counts(lines: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Aggregate :func:`steps` by URL pair into a count and the total wait in ``seconds``."""
    pairs = steps(lines, gap).groupBy("from_url", "to_url")
    return pairs.agg(
        F.sum("n").alias("n"),
        F.sum(col("wait_us") / MICROS_PER_SECOND).alias("seconds"),
    )


def transitions(counts: DataFrame) -> DataFrame:
    """Compute each URL pair's transition probability (``share``) and mean wait from :func:`step_counts`."""
    edges = counts.filter(col("from_url").isNotNull())
    return with_group_aggregate(
        edges, "leaving", F.sum, "n", by="from_url", spread="to_url"
    ).select(
        "from_url",
        "to_url",
        "n",
        (col("n") / col("leaving")).alias("share"),
        (col("seconds") / col("n")).alias("mean_seconds"),
    )


def url_pagerank(counts: DataFrame) -> DataFrame:
    """Compute each ``url``'s PageRank ``score`` in the navigation graph built from :func:`step_counts`."""
    urls = counts.select(col("to_url").alias("node")).distinct()
    edges = (
        counts.select("from_url", "to_url", "n")
        .dropna()
        .toDF("source", "target", "weight")
    )
    return page_rank(urls, edges).withColumnRenamed("node", "url")


def conversion_probabilities(
    counts: DataFrame, goal_path: str, max_steps: int = 10
) -> DataFrame:
    """Compute each ``url``'s probability (``chance``) of reaching the goal within ``max_steps`` from :func:`step_counts`."""
    urls = materialize(
        counts.groupBy(col("to_url").alias("node")).agg(F.sum("n").alias("requests")),
        "urls",
    )
    sources = urls.withColumnRenamed("node", "from_url")
    edges = broadcast_or_salted_join(
        counts.dropna(subset="from_url"), sources, by="from_url", spread="to_url"
    ).select(
        col("from_url").alias("source"),
        col("to_url").alias("target"),
        (col("n") / col("requests")).alias("weight"),
    )
    probabilities = reach_probability(
        urls.filter(url_path(col("node")) == goal_path), edges, max_steps
    )
    return (
        urls.join(probabilities, "node", "left")
        .fillna(0.0, ["value"])
        .toDF("url", "requests", "chance")
    )


def entries_and_exits(lines: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Count session entries, exits and bounces per URL, and compute the bounce rate."""
    line = struct("arrival_ts", "seq", "url")
    sessions = session_totals(
        lines,
        gap,
        entry=(F.min(line), F.min("entry")),
        exit=(F.max(line), F.max("exit")),
    )
    one = lit(1)
    zero = lit(0)
    bounced = (col("session_length") == 1).cast("int")
    entry_exit_rows = sessions.select(
        stack(
            lit(2), "entry.url", one, zero, bounced, "exit.url", zero, one, zero
        ).alias("url", "entries", "exits", "bounces")
    )
    counts = entry_exit_rows.groupBy("url").agg(
        *sum_aggregates(["entries", "exits", "bounces"])
    )
    return counts.withColumn("bounce_rate", try_divide("bounces", "entries"))


def top_session_prefixes(sessions: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return the ``k`` most common clickstream prefixes for each prefix length (``depth``)."""
    depths = sessions.withColumn(
        "depth", explode(sequence(lit(1), size("clickstream")))
    )
    path = array_join(F.slice("clickstream", 1, col("depth")), " ")
    counts = depths.groupBy("depth", path.alias("path")).agg(
        count("*").alias("sessions")
    )
    return top_k(counts, ["depth"], ["path"], k, score="sessions").select(
        "depth", "rank", "path", "sessions"
    )


def funnel_depths(
    lines: DataFrame, pages: Sequence[str], gap: int = SESSION_GAP
) -> DataFrame:
    """Return each session's entry ``site`` and funnel ``depth``, the number of ``pages`` it visited in order.

    Within a slice, ``from_N`` is the earliest stage from which an ordered chain of visits leads to stage
    N. The session reaches stage N in that slice if earlier slices completed every stage before ``from_N``.
    """
    if len(set(pages)) != len(pages):
        raise ValueError("a funnel must not list a page twice")
    stages = range(1, len(pages) + 1)
    stage = array_position(lit(list(pages)), url_path(col("url")))
    labelled = lines.withColumns(
        {"period": bucket_start("arrival_ts", gap), "stage": stage}
    )
    # Non-funnel lines only keep the session alive, so collapse them into one row per IP and gap-sized time bucket.
    visits = labelled.groupBy(
        "ip", "period", "stage", when(col("stage") > 0, col("seq"))
    ).agg(
        F.min(struct("arrival_ts", "seq", "site")).alias("opening"),
        F.max("arrival_ts").alias("last_ts"),
    )
    visits = with_range_slice(visits, "ip", "opening").withColumn(
        "slice", struct("period", "slice")
    )
    earlier_visits = (
        Window.partitionBy("ip", "slice")
        .orderBy("opening")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    for n in stages:
        chain_start = (
            F.min(f"from_{n - 1}").over(earlier_visits) if n > 1 else lit(None)
        )
        visits = visits.withColumn(
            f"from_{n}", when(col("stage") == n, coalesce(chain_start, lit(n)))
        )

    slices = visits.groupBy("ip", "slice").agg(
        F.min("opening").alias("opening"),
        F.max("last_ts").alias("last_ts"),
        *[F.min(f"from_{n}").alias(f"from_{n}") for n in stages],
    )
    slices = number_sessions(
        slices.withColumns({"first_ts": col("opening.arrival_ts"), "depth": lit(0)}),
        gap=gap,
    )
    earlier_slices = (
        Window.partitionBy("ip", "session")
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    for n in stages:
        prev_depth = coalesce(F.max("depth").over(earlier_slices), lit(0))
        slices = slices.withColumn(
            "depth", when(col(f"from_{n}") <= prev_depth + 1, n).otherwise(col("depth"))
        )
    return slices.groupBy("ip", "session").agg(
        F.min("opening")["site"].alias("site"), F.max("depth").alias("depth")
    )


def frequent_sequences(
    sessions: DataFrame, min_percent: int = 1, min_sessions: int = 2
) -> DataFrame:
    """Mine clickstreams with PrefixSpan for URL subsequences, contiguous or not, that meet the minimum support."""
    clickstreams = materialize(sessions.select("clickstream"), "clickstreams")
    total_count, multi_click_count = clickstreams.agg(
        count("*"), count_if(size("clickstream") > 1)
    ).first()
    min_count = max(min_sessions, -(-total_count * min_percent // 100))
    if multi_click_count < min_count:
        return sessions.sparkSession.createDataFrame(
            [], "path string, n_urls int, support bigint"
        )
    sequences = clickstreams.filter(size("clickstream") > 1).select(
        transform("clickstream", lambda url: array(url)).alias("sequence")
    )
    # Subtract 0.5 so that floating-point error cannot round the required count up by one session.
    min_support = (min_count - 0.5) / multi_click_count
    miner = PrefixSpan(
        minSupport=min_support,
        maxPatternLength=MAX_CLICKS,
        maxLocalProjDBSize=CLICKS_MINED_PER_TASK,
    )
    patterns = miner.findFrequentSequentialPatterns(sequences).filter(
        size("sequence") > 1
    )
    return patterns.select(
        array_join(flatten("sequence"), " ").alias("path"),
        size("sequence").alias("n_urls"),
        col("freq").alias("support"),
    )
