"""Streaming jobs that ingest the raw post feed, maintain a table of current posts and monitor feed health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, struct, try_divide, when

from streamlens.functions.ticks import MINUTE
from streamlens.operators.parsing import decode_feed
from streamlens.operators.windows import sum_aggregates, tick_table
from streamlens.sources.keyed import KeyedTable
from streamlens.sources.sinks import append_batch
from streamlens.sources.streams import Source
from streamlens.streaming.job import LIVE, Job, Run
from streamlens.streaming.panes import WindowAggregator
from streamlens.streaming.repeats import post_shard, with_deduplication

FEED_POSTS_SCHEMA = "feed_seq bigint, post_id bigint, created_at timestamp, author_id bigint, lang string, text string"
FEED_QUARANTINE_SCHEMA = (
    "feed_seq bigint, arrival_ts timestamp, kind string, payload string"
)
FEED_MINUTES_SCHEMA = "tick bigint, messages bigint, posts bigint, deletes bigint, rejected bigint, missed bigint, coverage double"
POST_STORE_SCHEMA = (
    "post_id bigint, deleted boolean, latest struct<arrival_ts: timestamp, feed_seq: bigint, text: string>,"
    " first_arrival timestamp, messages bigint"
)
REJECTED_KINDS = ("broken", "unknown")


def run_feed_ingest(
    spark: SparkSession,
    source: Source | str,
    output: str,
    checkpoint: str,
    run: Run = LIVE,
) -> Job:
    """Decode the raw feed into ``output/posts``, write invalid messages to ``output/quarantine``, and skip notices."""
    is_rejected = col("kind").isin(*REJECTED_KINDS)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        posts = batch.filter(col("kind") == "post").drop("kind", "payload")
        rejected = batch.filter(is_rejected).select(
            "feed_seq", "arrival_ts", "kind", "payload"
        )
        append_batch(posts, f"{output}/posts", batch_id)
        append_batch(rejected, f"{output}/quarantine", batch_id)

    with Job(spark, checkpoint, run, interval=10) as job:
        messages = decode_feed(job.read(source, "post_feed")).withColumn(
            "payload", when(is_rejected, col("payload"))
        )
        job.for_each_batch(
            messages.drop("missed"), with_deduplication(job, "feed_seq", process_batch)
        )
    return job


def _to_change_records(messages: DataFrame) -> DataFrame:
    """Convert post and delete messages to change records with the post store's schema."""
    is_post = col("kind") == "post"
    return messages.filter(col("post_id").isNotNull()).select(
        "post_id",
        (~is_post).alias("deleted"),
        when(is_post, struct("arrival_ts", "feed_seq", "text")).alias("latest"),
        when(is_post, col("arrival_ts")).alias("first_arrival"),
        is_post.cast("bigint").alias("messages"),
    )


def _merge_posts(rows: DataFrame) -> DataFrame:
    return rows.groupBy("post_id").agg(
        bool_or("deleted").alias("deleted"),
        when(~bool_or("deleted"), F.max("latest")).alias("latest"),
        F.min("first_arrival").alias("first_arrival"),
        F.sum("messages").alias("messages"),
    )


def run_post_store(
    spark: SparkSession,
    source: Source | str,
    output: str,
    checkpoint: str,
    run: Run = LIVE,
) -> Job:
    """Upsert the feed's posts, edits and delete notices into a table of current posts.

    A deleted post is kept as a tombstone without its text, so a late or redelivered message cannot restore it.
    """
    store = KeyedTable(spark, output, POST_STORE_SCHEMA, ["post_id"], post_shard())

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        store.merge(_to_change_records(batch), _merge_posts, batch_id)

    with Job(spark, checkpoint, run, interval=10) as job:
        decoded = decode_feed(job.read(source, "post_feed"))
        messages = decoded.select("feed_seq", "arrival_ts", "kind", "post_id", "text")
        job.for_each_batch(messages, with_deduplication(job, "feed_seq", process_batch))
    return job


def read_post_store(spark: SparkSession, path: str) -> DataFrame:
    """Return the latest version of each post in the store, excluding deleted posts."""
    posts = (
        KeyedTable(spark, path, POST_STORE_SCHEMA, ["post_id"], post_shard())
        .read()
        .filter(~col("deleted"))
    )
    return posts.select(
        "post_id", "latest.feed_seq", "latest.text", "first_arrival", "messages"
    )


def _fill_missing_minutes(minutes: DataFrame, ticks: range) -> DataFrame:
    partial_counts = minutes.withColumnsRenamed({"pane": "tick", "n": "messages"})
    gap_filled = tick_table(minutes.sparkSession, ticks).unionByName(
        partial_counts, allowMissingColumns=True
    )
    totals = gap_filled.groupBy("tick").agg(
        *sum_aggregates(["messages", "posts", "deletes", "rejected", "missed"])
    )
    return totals.withColumn(
        "coverage", try_divide("posts", col("posts") + col("missed").cast("double"))
    )


def run_feed_monitor(
    spark: SparkSession,
    source: Source | str,
    output: str,
    checkpoint: str,
    run: Run = LIVE,
    *,
    step: int = MINUTE,
) -> Job:
    """Count the feed's posts, deletes, rejected messages and withheld posts per minute, including empty minutes."""
    kind = col("kind")
    measures = [
        count_if(kind == "post").alias("posts"),
        count_if(kind == "delete").alias("deletes"),
        count_if(kind.isin(*REJECTED_KINDS)).alias("rejected"),
        *sum_aggregates(["missed"]),
    ]
    with Job(spark, checkpoint, run, interval=10) as job:
        decoded = decode_feed(job.read(source, "post_feed")).select(
            "feed_seq", "arrival_ts", "kind", "missed"
        )
        aggregator = WindowAggregator(
            job, decoded, size=step, slide=step, measures=measures, once_per="feed_seq"
        )
        aggregator.publish(_fill_missing_minutes, output)
    return job
