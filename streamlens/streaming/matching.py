"""Interval joins on streams.

A stream-stream join would emit every matching pair for a hot page or IP address. These jobs instead buffer
pending rows across micro-batches and apply the batch operators, which never materialize the pairs.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    explode,
    greatest,
    least,
    lit,
    sequence,
    unix_seconds,
    when,
)

from streamlens.functions.text import distinct_links
from streamlens.functions.ticks import DAY, HOUR, bucket_start, floor_to
from streamlens.operators.matching import (
    RETRY_JOIN_KEYS,
    request_attempts,
    match_retries,
    count_requests_around_mentions,
    prefilter_near_anchors,
)
from streamlens.operators.parsing import well_formed_lines
from streamlens.operators.posts import deduplicate_posts
from streamlens.operators.windows import WINDOW_SECONDS
from streamlens.sources.files import Files
from streamlens.sources.scratch import materialize, scratch_scope
from streamlens.sources.sinks import (
    FINAL_BATCH,
    append_batch,
    publish_partitions,
    read_folders,
)
from streamlens.sources.streams import Source
from streamlens.streaming.carry import CarryoverState
from streamlens.streaming.job import (
    MIN_EPOCH_SECONDS,
    DELAYED_TABLE,
    LIVE,
    Job,
    Run,
    cached,
)
from streamlens.streaming.repeats import SeenKeyStore

RETRIES_SCHEMA = (
    "seq bigint, site string, ip string, url string, retry_seq bigint, wait_us bigint"
)
LINK_TRAFFIC_SCHEMA = (
    "post_id bigint, link string, requests_before bigint, requests_after bigint"
)


def _join_by_time(
    job: Job,
    rows: DataFrame,
    max_arrival: Column,
    publish: Callable[[DataFrame, int, int], None],
    filter_retained: Callable[[DataFrame, int], DataFrame],
    output: str,
) -> None:
    """In each batch, ``publish`` the results finalized by the watermark and buffer the rows from ``filter_retained``."""
    state = CarryoverState(job)

    def publish_with_cleanup(
        buffered: DataFrame, prev_watermark: int, watermark: int, batch_id: int
    ) -> None:
        with scratch_scope(job.spark):
            publish(buffered, watermark, batch_id)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            prev_watermark = state.horizon(batch_id)
            buffered = state.rows(batch, batch_id).unionByName(batch)
            watermark = state.advance(buffered, max_arrival, batch_id)
            publish_with_cleanup(buffered, prev_watermark, watermark, batch_id)
            state.save(filter_retained(buffered, watermark).distinct(), batch_id)
            if not (
                late_rows := batch.filter(unix_seconds("arrival_ts") < prev_watermark)
            ).isEmpty():
                append_batch(late_rows, f"{output}/{DELAYED_TABLE}", batch_id)

    job.for_each_batch(rows, process_batch, ticking=True)
    if job.finishing:
        state.flush(publish_with_cleanup)


def run_retry_matching(
    spark: SparkSession,
    source: Source | str,
    output: str,
    checkpoint: str,
    run: Run = LIVE,
    *,
    within: int = WINDOW_SECONDS,
) -> Job:
    """Emit each server error once, ``within`` seconds after it, with the visitor's successful retry if any.

    An error delivered later than that is emitted immediately and matched against the retries still buffered.
    """
    arrival_sec = unix_seconds("arrival_ts")
    is_failure = col("failed")
    with Job(spark, checkpoint, run, interval=10) as job:
        seen_keys = SeenKeyStore.copies(job, "seq")

        def publish(buffered: DataFrame, watermark: int, batch_id: int) -> None:
            with cached(
                buffered.filter(
                    is_failure & (arrival_sec < watermark - within)
                ).distinct()
            ) as failures:
                append_batch(
                    match_retries(
                        seen_keys.admit(failures, batch_id),
                        buffered.filter(~is_failure),
                        within,
                    ),
                    output,
                    batch_id,
                )

        def filter_retained(buffered: DataFrame, watermark: int) -> DataFrame:
            recent = buffered.filter(arrival_sec >= watermark - within)
            # A success before the watermark is only needed if a failure with the same join keys is pending.
            candidates = prefilter_near_anchors(
                recent.filter(arrival_sec < watermark),
                recent.filter(is_failure),
                RETRY_JOIN_KEYS,
                0,
                within,
            )
            return recent.filter(arrival_sec >= watermark).unionByName(candidates)

        attempts = request_attempts(well_formed_lines(job.read(source, "access_log")))
        _join_by_time(
            job, attempts, F.max(arrival_sec), publish, filter_retained, output
        )
    return job


class _RequestHistory:
    """Archive of requests evicted from the buffer, partitioned by arrival hour and retained indefinitely."""

    def __init__(self, job: Job) -> None:
        self._spark = job.spark
        self._path = f"{job.checkpoint}/requests"

    def add(self, requests: DataFrame, batch_id: int) -> None:
        with_partition_cols = requests.withColumns(
            {"hour": bucket_start("arrival_ts", HOUR), "batch": lit(batch_id)}
        )
        writer = with_partition_cols.select(
            "seq", "arrival_ts", "link", "hour", "batch"
        ).write.format("parquet")
        publish_partitions(self._spark, writer, self._path, ["hour", "batch"])

    def around(self, posts: DataFrame, span: int) -> DataFrame:
        """Read the requests from all hourly partitions within ``span`` seconds of any post."""
        arrival_sec = unix_seconds("arrival_ts")
        fs = Files(self._spark, self._path)
        hours = posts.select(
            explode(
                sequence(
                    floor_to(arrival_sec - span, HOUR), arrival_sec + span, lit(HOUR)
                )
            )
        )
        paths = [
            path
            for (hour,) in hours.distinct().collect()
            for path in fs.glob(f"{self._path}/hour={hour}/*")
        ]
        return read_folders(
            self._spark, paths, "seq bigint, arrival_ts timestamp, link string"
        )


def run_link_traffic(
    spark: SparkSession,
    source: Source | str,
    output: str,
    checkpoint: str,
    run: Run = LIVE,
    *,
    log_source: Source | str,
    span: int = WINDOW_SECONDS,
    max_lag: int = DAY,
) -> Job:
    """Count the requests in ``log_source`` for each page a post links to, in the ``span`` before and after the post.

    A post is emitted once both streams have advanced past its span, so either may run ahead of the other. Log lines
    more than ``max_lag`` seconds behind the latest line are no longer buffered for the post stream. All evicted lines
    are archived in the checkpoint and read back for late posts, so ``max_lag`` does not affect the counts. Posts stay
    buffered until the log catches up, however far it lags.
    """
    arrival_sec = unix_seconds("arrival_ts")
    is_post = col("post_id").isNotNull()
    max_post_sec, max_log_sec = (
        coalesce(F.max(when(side, arrival_sec)), lit(MIN_EPOCH_SECONDS))
        for side in (is_post, ~is_post)
    )
    max_arrival = least(max_log_sec, greatest(max_post_sec, max_log_sec - max_lag))
    with Job(spark, checkpoint, replace(run, heartbeat=False), interval=10) as job:
        seen_keys = SeenKeyStore.posts(job)
        history = _RequestHistory(job)
        state = CarryoverState(job)

        def publish(buffered: DataFrame, watermark: int, batch_id: int) -> None:
            ready_posts = buffered.filter(is_post & (arrival_sec < watermark - span))
            requests = buffered.filter(~is_post).drop("post_id", "links")
            with cached(deduplicate_posts(ready_posts, links=col("links"))) as posts:
                mentions = materialize(
                    seen_keys.admit(posts, batch_id).withColumn(
                        "link", explode("links")
                    ),
                    "mentions",
                )
            archived = history.around(
                mentions.filter(arrival_sec < state.horizon(batch_id) - span), span
            )
            append_batch(
                count_requests_around_mentions(
                    mentions, requests.unionByName(archived), span
                ),
                output,
                batch_id,
            )
            if batch_id != FINAL_BATCH:
                history.add(
                    requests.filter(arrival_sec < watermark - 2 * span), batch_id
                )

        links = distinct_links(col("text")).alias("links")
        post_links = job.read(source, "posts").select("post_id", "arrival_ts", links)
        lines = well_formed_lines(job.read(log_source, "access_log"))
        page_requests = lines.select(
            "seq", "arrival_ts", concat(lit("https://"), "site", "url").alias("link")
        )
        events = post_links.unionByName(page_requests, allowMissingColumns=True)
        _join_by_time(
            job,
            events,
            max_arrival,
            publish,
            lambda buffered, watermark: buffered.filter(
                arrival_sec >= watermark - 2 * span
            ),
            output,
        )
    return job
